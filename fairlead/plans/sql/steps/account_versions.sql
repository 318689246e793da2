-- uses: member_rows
-- The keyed member rows; of any set of an account's rows, the lowest preference wins.
SELECT
    *,
    regexp_replace(consent, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS plain_consent,
    coalesce(lower(plain_consent) = 'true', false) AS consents,
    regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS plain_status,
    coalesce(plain_status IN ('Toujours inscrit', 'nan', ''), true) AS active,
    row_number() OVER (
        PARTITION BY key
        ORDER BY
            created_at DESC NULLS LAST,
            consents,
            list_transform(
                [birth_date, gender, acquisition_source, email, phone, profile_id, level_id,
                 domain_id, track_id, postal_code, region, department, country, consent,
                 optin_publisher, optin_finance, optin_housing, optin_coaching, optin_health,
                 status],
                lambda value: coalesce('+' || value, '')
            )
    ) AS preference
FROM member_rows
WHERE key IS NOT NULL
