-- uses: delivery_rows, account_versions, accounts, clean_times
WITH known AS (
    SELECT delivery_id, consents, active, value AS born_at
    FROM delivery_rows JOIN account_versions USING (key) LEFT JOIN clean_times ON raw = birth_date
    WHERE loaded_at IS NULL OR loaded_at <= delivered_at
    QUALIFY preference = min(preference) OVER (PARTITION BY delivery_id)
)
SELECT
    delivery_id, buyer_id, key AS member_id,
    CASE
        WHEN key IS NULL OR delivered_at IS NULL THEN 'unverifiable'
        WHEN consents IS NULL THEN 'no_account'
        WHEN NOT consents THEN 'no_consent'
        WHEN born_at + INTERVAL 6575 DAYS > delivered_at THEN 'minor'
        WHEN NOT active THEN 'inactive'
        ELSE 'ok'
    END AS finding,
    key IS NOT NULL AND key NOT IN (SELECT member_id FROM accounts WHERE eligible) AS recall,
    exclusive IS TRUE AND EXISTS (
        FROM delivery_rows AS other WHERE other.key = own.key AND other.buyer_id != own.buyer_id
    ) AS exclusivity_broken
FROM delivery_rows AS own LEFT JOIN known USING (delivery_id)
