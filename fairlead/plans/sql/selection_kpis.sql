-- uses: selected
SELECT
    selection,
    count(member_id) AS leads,
    count(*) FILTER (lead_class = 'A') AS class_a,
    coalesce(round(class_a / nullif(leads, 0) * 100), 0)::INTEGER AS class_a_percent,
    count(*) FILTER (no_show) AS no_shows,
    coalesce(round(no_shows / nullif(leads, 0) * 100), 0)::INTEGER AS no_show_percent,
    round_even(sum(cents) / (10 * leads), 0) / 10 AS mean_score
FROM selections LEFT JOIN selected USING (selection)
GROUP BY selection
