-- uses: accounts, member_actions
SELECT
    cohort_month,
    date_diff('month', cohort_month, acted_at)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT member_id) AS active_members,
    active_members / cohort_size AS retention
FROM (
    SELECT
        member_id,
        date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM accounts
)
JOIN member_actions USING (member_id)
WHERE acted_at >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
