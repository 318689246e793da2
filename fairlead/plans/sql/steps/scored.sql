-- uses: profiles
WITH signals AS (
    SELECT
        *,
        floor((epoch_us(as_of) - epoch_us(last_interaction_at)) / 864e8) AS idle_days,
        20 * event_registrations + 10 * events_attended + 15 * chatbot_sessions
            + 12 * email_clicked::INTEGER + 5 * email_opened::INTEGER AS points
    FROM profiles
),
parts AS (
    SELECT
        *,
        round_even(100 * exp(-15e-3 * greatest(coalesce(idle_days, 365), 0)) * 100, 0) / 100
            AS score_freshness,
        round_even(100 * tanh(points / 200) * 100, 0) / 100 AS score_intent,
        25e0 * (email IS NOT NULL)::INTEGER + 15 * (phone IS NOT NULL)::INTEGER
            + 15 * (region IS NOT NULL)::INTEGER + 10 * (birth_date IS NOT NULL)::INTEGER
            + 15 * (domain IS NOT NULL)::INTEGER + 20 * (level_label != '')::INTEGER
            AS score_completeness
    FROM signals
)
SELECT
    *,
    round_even(
        (score_freshness * 35e-2 + score_intent * 45e-2 + score_completeness * 20e-2) * 100, 0
    ) / 100 AS composite_score,
    round(composite_score * 100)::BIGINT AS cents,
    CASE
        WHEN optin_finance OR regexp_matches(lower(domain), 'banque|finance|assurance|comptab')
            THEN 'financial_entry'
        WHEN optin_housing OR regexp_matches(lower(domain), 'logement|immobilier')
            THEN 'housing_transition'
        WHEN optin_coaching THEN 'coaching'
        WHEN chatbot_sessions > 0 OR regexp_matches(
            lower(level_label), 'terminale|première|seconde|3ème|4ème|lycée|bts|bac\+1'
        ) THEN 'orientation_decision'
        ELSE 'undifferentiated'
    END AS life_moment,
    CASE
        WHEN idle_days < 0 OR idle_days > 99999 THEN NULL
        WHEN idle_days <= 7 THEN '0-7d'
        WHEN idle_days <= 30 THEN '8-30d'
        WHEN idle_days <= 90 THEN '31-90d'
        WHEN idle_days <= 365 THEN '91-365d'
        ELSE '365d+'
    END AS recency_bucket
FROM parts
