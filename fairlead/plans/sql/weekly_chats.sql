SELECT
    row_number() OVER (ORDER BY monday)::INTEGER AS position,
    monday || '/' || (monday + 6) AS week,
    sessions,
    ended
FROM (
    SELECT
        date_trunc('week', created_at)::DATE AS monday,
        count(chat_id) AS sessions,
        count(*) FILTER (status = 'ended') AS ended
    FROM chats
    WHERE created_at IS NOT NULL
    GROUP BY monday
    ORDER BY monday DESC
    LIMIT 16
)
