-- Every raw id with its key.
SELECT raw, CASE WHEN cut NOT IN ('', 'nan', 'None') THEN cut END AS key
FROM (
    SELECT
        raw,
        regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
        regexp_replace(stripped, '\.0$', '') AS cut
    FROM (
        SELECT unnest([member_id, level_id, profile_id, domain_id, track_id]) AS raw FROM members
        UNION SELECT member_id FROM registrations
        UNION SELECT member_id FROM messages
        UNION SELECT member_id FROM chats
        UNION SELECT member_id FROM lead_deliveries
        UNION SELECT member_id FROM followup_trial
        UNION SELECT id FROM dim_level
        UNION SELECT id FROM dim_profile
        UNION SELECT id FROM dim_domain
        UNION SELECT id FROM dim_track
    )
)
