-- uses: clocks, registration_rows
SELECT
    as_of,
    key AS member_id,
    count(registration_id) AS event_registrations,
    count(*) FILTER (came) AS events_attended,
    max(registered_at) AS last_registration_at,
    coalesce(string_agg(DISTINCT season, ';' ORDER BY season), '') AS seasons,
    any_value(field_interests ORDER BY registration_id, field_interests) AS field_interests,
    any_value(channel_interests ORDER BY registration_id, channel_interests) AS channel_interests,
    any_value(city ORDER BY registration_id, city) AS city,
    event_registrations > 0 AND events_attended = 0 AS no_show,
    any_value(given_level ORDER BY registration_id, given_level) AS registration_level
FROM (
    SELECT *, coalesce(nullif(level, ''), nullif(group_level, '')) AS given_level
    FROM registration_rows
)
JOIN clocks ON coalesce(loaded_at <= loaded_by, true)
WHERE key IS NOT NULL
GROUP BY as_of, key
