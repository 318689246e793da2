-- uses: scored
SELECT
    member_id, event_registrations, events_attended, no_show, emails_received, email_opened,
    email_clicked, chatbot_sessions, last_interaction_at, level_label, composite_score
FROM scored
