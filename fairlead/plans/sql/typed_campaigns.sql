-- uses: clean_times
SELECT
    journey_id, service, sent_on, sent_at,
    strftime(date_trunc('week', sent_at), '%Y-%m-%d/')
        || strftime(date_trunc('week', sent_at) + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
    counts[1] AS sends,
    counts[2] AS unique_clicks,
    counts[3] AS total_clicks,
    counts[4] AS unsubscribes
FROM (
    SELECT
        journey_id, service, sent_on, value AS sent_at,
        [
            regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            FOR cell IN [sends, unique_clicks, total_clicks, unsubscribes]
        ] AS texts,
        [
            TRY_CAST(regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR cell IN texts
        ] AS numbers,
        [if(isfinite(number), number, 0) FOR number IN numbers] AS counts
    FROM campaigns LEFT JOIN clean_times ON raw = sent_on
    WHERE season = '25/26'
)
