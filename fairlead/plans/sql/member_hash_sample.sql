-- uses: source_rows
SELECT
    key AS member_id,
    count(*) FILTER (table_name = 'registrations') AS registration_rows,
    count(*) FILTER (table_name = 'members') AS member_rows,
    count(*) FILTER (table_name = 'messages') AS message_rows,
    count(*) FILTER (table_name = 'chats') AS chat_rows
FROM source_rows
WHERE ('0x' || left(md5('42:' || key), 8))::BIGINT % 100 < 30
GROUP BY key
