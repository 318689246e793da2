-- uses: selected
SELECT
    'leads_' || CASE selection
        WHEN 'hot' THEN lead_class
        WHEN 'absent' THEN 'all'
        WHEN 'narrow' THEN lead_class || '_' || region
        ELSE region
    END || '_2026-05-04' AS export_name,
    member_id, lead_class, composite_score, score_freshness, score_intent, score_completeness,
    nullif(region, '') AS region,
    nullif(level_label, '') AS level_label,
    recency_bucket, no_show, life_moment
FROM selected
WHERE selection != 'everyone'
