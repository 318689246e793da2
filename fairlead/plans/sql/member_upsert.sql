-- uses: account_versions
WITH batched AS (
    SELECT
        *,
        CASE WHEN loaded_at < '2026-01-01' THEN 1 WHEN loaded_at < '2026-04-01' THEN 2 ELSE 3 END
            AS batch
    FROM account_versions
),
past AS (
    SELECT
        key,
        min(batch) AS first_batch,
        arg_min(consents, preference) FILTER (batch <= 1)
            OR arg_min(consents, preference) FILTER (batch <= 2) AS had_consent
    FROM batched
    GROUP BY key
)
SELECT
    key AS member_id, created_at, region, status, consents AS consent, first_batch,
    coalesce(had_consent, false) AND NOT consents AS consent_withdrawn
FROM batched JOIN past USING (key)
WHERE preference = 1
