-- uses: clocks, account_versions, dimension_lookup, clean_times
WITH winners AS (
    SELECT *
    FROM account_versions JOIN clocks ON coalesce(loaded_at <= loaded_by, true)
    QUALIFY preference = min(preference) OVER (PARTITION BY as_of, key)
),
labelled AS (SELECT dimension, raw, label FROM dimension_lookup JOIN clean_keys ON key = id)
SELECT
    as_of, key AS member_id, created_at, birth_date, email, phone,
    (SELECT label FROM labelled WHERE dimension = 'dim_level' AND raw = level_id) AS level,
    gender, acquisition_source,
    (SELECT label FROM labelled WHERE dimension = 'dim_profile' AND raw = profile_id) AS profile,
    (SELECT label FROM labelled WHERE dimension = 'dim_domain' AND raw = domain_id) AS domain,
    (SELECT label FROM labelled WHERE dimension = 'dim_track' AND raw = track_id) AS track,
    region, department, country, consents AS consent, optin_publisher,
    coalesce(lower(optin_finance) = 'true', false) AS optin_finance,
    coalesce(lower(optin_housing) = 'true', false) AS optin_housing,
    coalesce(lower(optin_coaching) = 'true', false) AS optin_coaching,
    status, plain_status,
    floor((epoch_us(as_of) - epoch_us(born.value)) / 864e8) AS days_old,
    coalesce(days_old >= 6575, true) AS adult,
    active,
    consents AND adult AND active AS eligible,
    trunc(days_old / 365.25)::BIGINT AS estimated_age
FROM winners LEFT JOIN clean_times AS born ON born.raw = birth_date
