-- uses: chat_rows
SELECT
    date_trunc('week', created_at)::DATE AS week_start,
    count(*) AS sessions,
    count(*) FILTER (has_ended) AS ended,
    count(*) FILTER (keyed_rows = 0) AS anonymous
FROM (
    SELECT created_at, bool_or(status = 'ended') AS has_ended, count(key) AS keyed_rows
    FROM chat_rows
    WHERE chat_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY chat_id, created_at
)
GROUP BY week_start
