-- uses: selected
SELECT
    selection,
    row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, level_label)::INTEGER
        AS position,
    level_label,
    count(*) AS leads,
    count(*) FILTER (no_show) AS no_shows,
    round_even(no_shows / leads * 100 * 10, 0) / 10 AS no_show_rate
FROM selected
WHERE level_label NOT IN ('', '—')
GROUP BY selection, level_label
QUALIFY position <= 8
