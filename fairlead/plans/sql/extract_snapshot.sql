-- uses: dimensions, dimension_rows
WITH counted(table_name, rows_read, candidates, cap) AS (
    SELECT 'registrations', count(*), count(member_id) FILTER (
        ('0x' || left(md5('42:' || registration_id), 8))::BIGINT % 100 < 30
    ), 10000
    FROM registrations
    UNION ALL
    SELECT 'members', count(*), count(*) FILTER (
        ('0x' || left(md5('42:' || member_id), 8))::BIGINT % 100 < 30
    ), 10000
    FROM members
    UNION ALL
    SELECT 'messages', count(*), count(*) FILTER (
        season = '25/26' AND ('0x' || left(md5('42:' || message_id), 8))::BIGINT % 100 < 40
    ), 10000
    FROM messages
    UNION ALL
    SELECT 'chats', count(*), count(*), 10000 FROM chats
    UNION ALL
    SELECT 'campaigns', count(*), count(*) FILTER (season = '25/26'), NULL FROM campaigns
    UNION ALL
    SELECT dimensions.dimension, count(found.dimension), count(found.dimension), NULL
    FROM dimensions LEFT JOIN dimension_rows AS found ON found.dimension = dimensions.dimension
    GROUP BY dimensions.dimension
)
SELECT table_name, rows_read, candidates, least(candidates, cap) AS rows_written FROM counted
