-- uses: ranked_leads
SELECT
    row_number() OVER (ORDER BY count(*) DESC, region)::INTEGER AS position,
    region,
    count(*) AS leads,
    round_even(sum(cents) / (10 * count(*)), 0) / 10 AS mean_score
FROM ranked_leads
WHERE region IS NOT NULL
GROUP BY region
HAVING count(*) >= 3
QUALIFY position <= 10
