-- uses: weekly_score_history
SELECT as_of, old_class, new_class, count(*) AS members
FROM (
    SELECT
        as_of,
        lag(lead_class) OVER (PARTITION BY member_id ORDER BY as_of) AS old_class,
        lead_class AS new_class
    FROM (FROM clocks, (SELECT DISTINCT member_id FROM weekly_score_history))
    LEFT JOIN weekly_score_history USING (as_of, member_id)
)
WHERE as_of > (SELECT min(as_of) FROM clocks) AND coalesce(old_class, new_class) IS NOT NULL
GROUP BY ALL
