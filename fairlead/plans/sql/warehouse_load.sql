-- uses: registration_rows, member_rows, message_rows, chat_rows, dimensions, dimension_rows
SELECT
    'registrations' AS table_name,
    count(*) AS rows_read,
    count(key) AS rows_kept,
    count(DISTINCT key) AS distinct_keys
FROM registration_rows
UNION ALL
SELECT 'members', count(*), count(*), count(DISTINCT key) FROM member_rows
UNION ALL
SELECT 'chats', count(*), count(key), count(DISTINCT key) FROM chat_rows
UNION ALL
SELECT
    'messages', count(*),
    count(key) FILTER (season = '25/26'), count(DISTINCT key) FILTER (season = '25/26')
FROM message_rows
UNION ALL
SELECT
    'campaigns', count(*),
    count(*) FILTER (season = '25/26'), count(DISTINCT journey_id) FILTER (season = '25/26')
FROM campaigns
UNION ALL
SELECT dimension, count(pair), count(DISTINCT pair), count(DISTINCT key)
FROM dimensions LEFT JOIN (SELECT *, [id, label] AS pair FROM dimension_rows) USING (dimension)
GROUP BY dimension
