-- uses: selection_noshow_by_level
WITH regions AS (
    SELECT
        selection,
        region AS top_region,
        count(*) AS region_leads,
        round_even(sum(cents) / (10 * count(*)), 0) / 10 AS region_mean_score
    FROM selected
    WHERE region NOT IN ('', '—', 'nan', 'None')
    GROUP BY selection, region
    QUALIFY row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, region) = 1
),
levels AS (
    SELECT
        selection,
        level_label AS top_level,
        leads AS level_leads,
        no_shows AS level_no_shows,
        round(no_shows / leads * 100)::INTEGER AS level_no_show_percent
    FROM selection_noshow_by_level
    WHERE position = 1
)
SELECT *
FROM (SELECT DISTINCT selection FROM selected)
LEFT JOIN regions USING (selection)
LEFT JOIN levels USING (selection)
