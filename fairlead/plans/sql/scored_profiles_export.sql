-- uses: build_profiles, score_profiles, classify_profiles
SELECT * EXCLUDE (birth_date, email, phone, score_rank) REPLACE (
    nullif(seasons, '') AS seasons,
    nullif(field_interests, '') AS field_interests,
    nullif(channel_interests, '') AS channel_interests,
    nullif(city, '') AS city,
    nullif(gender, '') AS gender,
    nullif(acquisition_source, '') AS acquisition_source,
    nullif(profile, '') AS profile,
    nullif(domain, '') AS domain,
    nullif(track, '') AS track,
    nullif(region, '') AS region,
    nullif(department, '') AS department,
    nullif(country, '') AS country,
    nullif(optin_publisher, '') AS optin_publisher,
    nullif(status, '') AS status,
    nullif(level, '') AS level,
    nullif(level_label, '') AS level_label
)
FROM build_profiles
JOIN score_profiles USING (member_id)
JOIN classify_profiles USING (member_id, composite_score)
