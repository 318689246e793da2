-- uses: registration_sums, accounts, message_sums, chat_sums
SELECT
    *,
    greatest(last_registration_at, last_sent_at, last_chat_at, created_at) AS last_interaction_at,
    split_part(split_part(level, ';', 1), '¤', 1) AS first_level,
    regexp_replace(first_level, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS plain_level,
    CASE WHEN plain_level NOT IN ('nan', 'None', '(Vide)') THEN plain_level ELSE '' END
        AS level_label
FROM (
    SELECT * REPLACE (
        coalesce(emails_received, 0) AS emails_received,
        coalesce(email_opened, false) AS email_opened,
        coalesce(email_clicked, false) AS email_clicked,
        coalesce(chatbot_sessions, 0) AS chatbot_sessions,
        coalesce(nullif(level, ''), registration_level) AS level
    )
    FROM registration_sums
    LEFT JOIN accounts USING (as_of, member_id)
    LEFT JOIN message_sums USING (as_of, member_id)
    LEFT JOIN chat_sums USING (as_of, member_id)
)
