-- uses: classes, classify_profiles, ranked_leads
SELECT *, members / nullif(sum(members) OVER (PARTITION BY population), 0) AS share
FROM (
    SELECT 'scored' AS population, lead_class, count(member_id) AS members
    FROM classes LEFT JOIN classify_profiles USING (lead_class)
    GROUP BY lead_class
    UNION ALL
    SELECT 'leads', lead_class, count(member_id)
    FROM classes LEFT JOIN ranked_leads USING (lead_class)
    GROUP BY lead_class
)
