-- uses: registration_rows
SELECT
    row_number() OVER (ORDER BY count(*) DESC, plain)::INTEGER AS position,
    plain AS level,
    count(*) AS total,
    count(*) FILTER (NOT came) AS no_shows,
    round_even(no_shows / total * 100 * 10, 0) / 10 AS no_show_rate
FROM (
    SELECT
        came,
        split_part(level, ';', 1) AS entry,
        regexp_replace(entry, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS plain
    FROM registration_rows
)
WHERE plain NOT IN ('', 'nan')
GROUP BY plain
QUALIFY position <= 8
