-- uses: ranked_leads
SELECT
    row_number() OVER (ORDER BY count(*) DESC, life_moment)::INTEGER AS position,
    life_moment,
    count(*) AS leads,
    count(*) / any_value(n) AS share
FROM ranked_leads
GROUP BY life_moment
