-- uses: registration_rows, message_rows, chat_rows
SELECT
    key AS member_id,
    row_number() OVER timeline AS step,
    kind,
    acted_at,
    (epoch_us(acted_at) - epoch_us(lag(acted_at) OVER timeline)) // 1000000 AS gap_seconds
FROM (
    SELECT key, 'registration' AS kind, registered_at AS acted_at FROM registration_rows
    UNION SELECT key, 'attendance', arrived_at FROM registration_rows WHERE came
    UNION SELECT key, 'click', sent_at FROM message_rows WHERE clicked
    UNION SELECT key, 'chat', created_at FROM chat_rows
)
WHERE key IS NOT NULL AND acted_at IS NOT NULL
WINDOW timeline AS (PARTITION BY key ORDER BY acted_at, kind)
