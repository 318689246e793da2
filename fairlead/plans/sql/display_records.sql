-- uses: ranked_leads
SELECT coalesce(nullif(nullif(COLUMNS(*)::VARCHAR, 'nan'), 'None'), '') AS "\0"
FROM (
    SELECT
        member_id, lead_class, composite_score, score_freshness, score_intent, score_completeness,
        life_moment, recency_bucket, level_label, field_interests, city, region, estimated_age,
        if(no_show, 'True', 'False') AS no_show,
        event_registrations, events_attended, chatbot_sessions,
        if(email_opened, 'True', 'False') AS email_opened,
        if(email_clicked, 'True', 'False') AS email_clicked,
        acquisition_source
    FROM ranked_leads
)
