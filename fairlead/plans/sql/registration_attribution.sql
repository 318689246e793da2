-- uses: registration_rows, message_rows
SELECT signups.key AS member_id, registered_at, sent_at AS click_sent_at, journey_id
FROM (SELECT DISTINCT key, registered_at FROM registration_rows) AS signups
LEFT JOIN (FROM message_rows WHERE clicked) AS clicks
    ON clicks.key = signups.key
    AND sent_at BETWEEN registered_at - INTERVAL 168 HOUR AND registered_at
WHERE signups.key IS NOT NULL AND registered_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY signups.key, registered_at ORDER BY sent_at DESC, journey_id NULLS LAST
)
