-- uses: clean_keys
SELECT dimension, id, label, key
FROM (
    SELECT 'dim_level' AS dimension, id, label FROM dim_level
    UNION ALL SELECT 'dim_profile', id, label FROM dim_profile
    UNION ALL SELECT 'dim_domain', id, label FROM dim_domain
    UNION ALL SELECT 'dim_track', id, label FROM dim_track
)
LEFT JOIN clean_keys ON raw = id
