-- uses: accounts
WITH RECURSIVE contacts AS (
    SELECT member_id, contact
    FROM (
        SELECT member_id, unnest([
            'email:' || lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
            'phone:' || regexp_replace(phone, '[^0-9]', '', 'g')
        ]) AS contact
        FROM accounts
    )
    WHERE contact NOT IN ('email:', 'phone:')
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
),
links AS MATERIALIZED (
    SELECT DISTINCT a.member_id AS origin, b.member_id AS target
    FROM contacts AS a JOIN contacts AS b ON a.contact = b.contact AND a.member_id != b.member_id
),
reachable(member_id, other) AS (
    SELECT member_id, member_id FROM accounts
    UNION
    SELECT member_id, target FROM reachable JOIN links ON origin = other
)
SELECT member_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY member_id
