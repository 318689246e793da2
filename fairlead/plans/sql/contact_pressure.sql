-- uses: message_rows
SELECT
    key AS member_id,
    count(*) AS sends,
    max(pressure) AS peak_sends,
    first(sent_at ORDER BY pressure DESC, sent_at) AS peak_at
FROM (
    SELECT
        key,
        sent_at,
        count(*) OVER (
            PARTITION BY key ORDER BY sent_at
            RANGE BETWEEN INTERVAL '167:59:59.999999' PRECEDING AND CURRENT ROW
        ) AS pressure
    FROM (SELECT DISTINCT key, message_id, sent_at FROM message_rows)
    WHERE key IS NOT NULL AND message_id IS NOT NULL AND sent_at IS NOT NULL
)
GROUP BY key
