-- uses: accounts, member_actions
WITH signed_up AS (
    SELECT *, (
        SELECT min(acted_at) FROM member_actions AS done
        WHERE done.member_id = accounts.member_id
            AND kind = 'registration' AND coalesce(acted_at >= created_at, true)
    ) AS registered_at
    FROM accounts
),
arrived AS (
    SELECT *, (
        SELECT min(acted_at) FROM member_actions AS done
        WHERE done.member_id = signed_up.member_id
            AND kind = 'attendance' AND acted_at >= registered_at
    ) AS attended_at
    FROM signed_up
)
SELECT
    acquisition_source,
    count(*) AS accounts,
    count(registered_at) AS registered,
    count(attended_at) AS attended,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM member_actions AS done
        WHERE done.member_id = arrived.member_id AND kind IN ('click', 'chat')
            AND acted_at > attended_at AND acted_at <= attended_at + INTERVAL 30 DAY
    )) AS engaged
FROM arrived
GROUP BY acquisition_source
