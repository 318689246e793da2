-- uses: clean_keys
WITH cases AS (
    SELECT
        min(category) AS category,
        bool_and(holdout) AS holdout,
        (min(sent_at) <= '2026-05-04 12:00:00' IS TRUE)::INT AS reached,
        (min(reused_at) <= '2026-05-04 12:00:00' IS TRUE)::INT AS returned
    FROM followup_trial JOIN clean_keys ON raw = member_id
    WHERE key IS NOT NULL AND event_code IS NOT NULL
    GROUP BY key, event_code
)
SELECT
    overall, category,
    count(*) FILTER (NOT holdout) AS treated_cases,
    count(*) FILTER (holdout) AS holdout_cases,
    avg(returned) FILTER (NOT holdout) AS treated_rate,
    avg(returned) FILTER (holdout) AS holdout_rate,
    treated_rate - holdout_rate AS effect,
    196e-2 * sqrt(
        treated_rate * (1 - treated_rate) / treated_cases
        + holdout_rate * (1 - holdout_rate) / holdout_cases
    ) AS margin,
    effect / nullif(avg(reached) FILTER (NOT holdout) - avg(reached) FILTER (holdout), 0)
        AS effect_if_reached
FROM (
    SELECT false AS overall, * FROM cases
    UNION ALL
    SELECT true, * REPLACE (NULL AS category) FROM cases
)
WHERE holdout IS NOT NULL
GROUP BY overall, category
