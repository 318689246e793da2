-- Every raw time text with its value.
SELECT
    raw,
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(text AS TIMESTAMP)
        WHEN regexp_full_match(
            text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z| UTC|[+-]\d\d:\d\d)?'
        ) THEN TRY_CAST(regexp_replace(text, '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(TRY_CAST(regexp_extract(text, '\+(\d\d:\d\d)', 1) AS INTERVAL), '0:00')
            + coalesce(TRY_CAST(regexp_extract(text, '-(\d\d:\d\d)', 1) AS INTERVAL), '0:00')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
            THEN coalesce(try_strptime(text, '%m/%d/%Y'), try_strptime(text, '%d/%m/%Y'))
        WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
    END AS value
FROM (
    SELECT raw, regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM (SELECT birth_date AS raw FROM members UNION SELECT sent_on FROM campaigns)
)
