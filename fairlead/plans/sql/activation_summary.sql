-- uses: classes, ranked_leads
SELECT *, leads / nullif((SELECT count(*) FROM ranked_leads), 0) AS share
FROM (
    SELECT 'total' AS section, 'all' AS label, count(*) AS leads FROM ranked_leads
    UNION ALL
    SELECT 'class', lead_class, count(member_id)
    FROM classes LEFT JOIN ranked_leads USING (lead_class)
    GROUP BY lead_class
    UNION ALL
    SELECT 'life_moment', life_moment, count(*) FROM ranked_leads GROUP BY life_moment
    UNION ALL
    SELECT 'no_show', 'no_show', count(*) FROM ranked_leads WHERE no_show
)
