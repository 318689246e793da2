-- uses: message_rows, registration_rows
SELECT DISTINCT key AS member_id, sent_at
FROM message_rows AS click
WHERE clicked AND key IS NOT NULL AND sent_at <= TIMESTAMP '2026-05-02 12:00:00'
    AND NOT EXISTS (
        SELECT 1 FROM registration_rows AS signup
        WHERE signup.key = click.key
            AND registered_at BETWEEN sent_at AND sent_at + INTERVAL 48 HOUR
    )
