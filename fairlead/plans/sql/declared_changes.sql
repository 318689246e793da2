-- uses: registration_rows
WITH declared AS (
    SELECT
        key, registered_at,
        unnest(['registration_level', 'field_interests', 'channel_interests', 'city']) AS attribute,
        unnest([
            coalesce(nullif(level, ''), nullif(group_level, '')),
            field_interests, channel_interests, city
        ]) AS value
    FROM registration_rows
    WHERE key IS NOT NULL AND registered_at IS NOT NULL
),
ends AS (
    SELECT
        key AS member_id, attribute,
        first(value ORDER BY registered_at, value) AS first_value,
        first(value ORDER BY registered_at DESC, value) AS latest_value,
        min(registered_at) AS first_at, max(registered_at) AS latest_at
    FROM declared
    WHERE value IS NOT NULL
    GROUP BY key, attribute
)
SELECT * FROM ends WHERE first_value != latest_value
