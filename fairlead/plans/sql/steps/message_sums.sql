-- uses: clocks, message_rows
SELECT
    as_of,
    key AS member_id,
    count(message_id) AS emails_received,
    bool_or(opened) AS email_opened,
    bool_or(clicked) AS email_clicked,
    max(sent_at) AS last_sent_at
FROM message_rows JOIN clocks ON coalesce(loaded_at <= loaded_by, true)
WHERE key IS NOT NULL AND season = '25/26'
GROUP BY as_of, key
