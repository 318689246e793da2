-- uses: message_rows
SELECT
    sent_at::DATE AS sent_day,
    service,
    count(DISTINCT message_id) AS sent,
    count(DISTINCT message_id) FILTER (opened) AS opened,
    count(DISTINCT message_id) FILTER (clicked) AS clicked,
    count(DISTINCT message_id) FILTER (unsubscribed) AS unsubscribed
FROM message_rows
WHERE message_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY sent_day, service
