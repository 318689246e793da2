-- uses: member_actions
SELECT
    member_id,
    min(acted_at) AS started_at,
    max(acted_at) AS ended_at,
    count(*) AS actions,
    count(*) FILTER (kind = 'registration') AS registrations
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY member_id ORDER BY step) AS burst
    FROM (
        SELECT
            *,
            acted_at > lag(acted_at) OVER (PARTITION BY member_id ORDER BY step) + INTERVAL 72 HOUR
                AS after_pause
        FROM member_actions
    )
)
GROUP BY member_id, burst
