-- uses: clocks, chat_rows
SELECT
    as_of,
    key AS member_id,
    count(chat_id) AS chatbot_sessions,
    max(last_message_at) AS last_chat_at
FROM chat_rows JOIN clocks ON coalesce(loaded_at <= loaded_by, true)
WHERE key IS NOT NULL
GROUP BY as_of, key
