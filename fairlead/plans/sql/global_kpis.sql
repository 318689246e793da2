-- uses: ranked_leads
SELECT
    count(*) AS total_leads,
    count(*) FILTER (lead_class = 'A') AS class_a,
    count(*) FILTER (lead_class = 'B') AS class_b,
    count(*) FILTER (lead_class = 'C') AS class_c,
    round_even(median(cents) / 10, 0) / 10 AS median_score,
    (SELECT count(*) FROM scored) AS total_scored,
    count(*) FILTER (no_show) AS no_show_leads
FROM ranked_leads
