-- uses: clean_keys
-- The rows of the four keyed tables in one shape.
SELECT stacked.*, key
FROM (
    SELECT
        'registrations' AS table_name, member_id AS raw_id, to_json(t)::VARCHAR AS whole_row,
        registered_at AS event_time, greatest(registered_at, arrived_at) AS changed_at, loaded_at
    FROM registrations AS t
    UNION ALL
    SELECT 'members', member_id, to_json(t)::VARCHAR, created_at, created_at, loaded_at
    FROM members AS t
    UNION ALL
    SELECT 'messages', member_id, to_json(t)::VARCHAR, sent_at, sent_at, loaded_at
    FROM messages AS t
    UNION ALL
    SELECT
        'chats', member_id, to_json(t)::VARCHAR,
        created_at, greatest(created_at, last_message_at), loaded_at
    FROM chats AS t
) AS stacked
LEFT JOIN clean_keys ON raw = raw_id
