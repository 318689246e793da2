-- uses: message_rows
SELECT
    message_id,
    min(key) AS member_id,
    min(journey_id) AS journey_id,
    min(season) AS season,
    min(sent_at) AS sent_at,
    bool_or(opened) AS opened,
    bool_or(clicked) AS clicked,
    bool_or(unsubscribed) AS unsubscribed,
    count(*) AS source_rows
FROM message_rows
WHERE message_id IS NOT NULL
GROUP BY message_id
