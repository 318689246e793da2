-- uses: weekly_score_history, member_actions
SELECT
    *,
    EXISTS (
        SELECT 1
        FROM member_actions AS later
        WHERE later.member_id = past.member_id
            AND kind != 'attendance'
            AND acted_at > as_of AND acted_at <= as_of + INTERVAL 28 DAY
    ) AS responded
FROM weekly_score_history AS past
WHERE as_of <= TIMESTAMP '2026-04-06 12:00:00'
