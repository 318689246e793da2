-- uses: ranked_leads
SELECT
    concat(
        1 - grouping(lead_class), 1 - grouping(region), 1 - grouping(level_label),
        1 - grouping(recency_bucket), 1 - grouping(no_show)
    ) AS facets,
    lead_class, region, level_label, recency_bucket, no_show,
    count(*) AS leads,
    count(*) FILTER (lead_class = 'A') AS class_a,
    count(*) FILTER (no_show) AS no_shows,
    sum(cents) / (100 * count(*)) AS mean_score
FROM ranked_leads
GROUP BY CUBE (lead_class, region, level_label, recency_bucket, no_show)
HAVING count(*) > 0
