-- uses: classes, buckets, ranked_leads
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value)::INTEGER AS position
FROM (
    SELECT 'regions' AS facet, region AS value FROM ranked_leads
    UNION SELECT 'levels', level_label FROM ranked_leads
    UNION SELECT 'life_moments', life_moment FROM ranked_leads
)
WHERE value NOT IN ('', 'nan')
UNION ALL SELECT 'classes', lead_class, position FROM classes
UNION ALL SELECT 'recency_buckets', recency_bucket, position FROM buckets
