-- uses: ranked_leads
SELECT
    member_id, lead_class, composite_score, score_freshness, score_intent, score_completeness,
    life_moment, recency_bucket,
    nullif(level_label, '') AS level_label,
    nullif(field_interests, '') AS field_interests,
    nullif(city, '') AS city,
    nullif(region, '') AS region,
    nullif(acquisition_source, '') AS acquisition_source,
    estimated_age, no_show, event_registrations, events_attended, chatbot_sessions, email_opened,
    email_clicked
FROM ranked_leads
