-- uses: profiles
SELECT
    count(*) AS profiles,
    count(*) - count(reason) AS kept,
    count(reason) AS excluded,
    count(*) FILTER (reason = 'no_account') AS no_account,
    count(*) FILTER (reason = 'no_consent') AS no_consent,
    count(*) FILTER (reason = 'minor') AS minor,
    count(*) FILTER (reason = 'inactive') AS inactive,
    count(*) FILTER (reason IS NULL AND estimated_age IS NULL) AS kept_unknown_age
FROM (
    SELECT
        estimated_age,
        CASE
            WHEN consent IS NULL THEN 'no_account'
            WHEN NOT consent THEN 'no_consent'
            WHEN NOT adult THEN 'minor'
            WHEN NOT active THEN 'inactive'
        END AS reason
    FROM profiles
)
