-- uses: selected
SELECT
    selection,
    row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, region)::INTEGER AS position,
    region,
    count(*) AS leads,
    round_even(sum(cents) / (10 * count(*)), 0) / 10 AS mean_score
FROM selected
WHERE region NOT IN ('', '—', 'nan', 'None')
GROUP BY selection, region
HAVING count(*) >= 2
QUALIFY position <= 8
