-- uses: account_versions
WITH moments AS (SELECT DISTINCT key, loaded_at AS moment FROM account_versions),
states AS (
    SELECT
        key, moment,
        [
            consents,
            coalesce(lower(optin_finance) = 'true', false),
            coalesce(lower(optin_housing) = 'true', false),
            coalesce(lower(optin_coaching) = 'true', false),
            active
        ] AS state
    FROM moments JOIN account_versions USING (key)
    WHERE loaded_at IS NULL OR loaded_at <= moment
    QUALIFY preference = min(preference) OVER (PARTITION BY key, moment)
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY key ORDER BY moment NULLS FIRST)
)
SELECT
    key AS member_id, row_number() OVER in_time AS version,
    moment AS valid_from, lead(moment) OVER in_time AS valid_to,
    state[1] AS consent, state[2] AS optin_finance, state[3] AS optin_housing,
    state[4] AS optin_coaching, state[5] AS active
FROM changes
WINDOW in_time AS (PARTITION BY key ORDER BY moment NULLS FIRST)
