-- uses: profiles
SELECT
    member_id, event_registrations, events_attended, last_registration_at, seasons,
    field_interests, channel_interests, city, no_show, created_at, birth_date, email, phone, gender,
    acquisition_source, profile, domain, track, region, department, country, consent,
    optin_publisher, optin_finance, optin_housing, optin_coaching, status, emails_received,
    email_opened, email_clicked, last_sent_at, chatbot_sessions, last_chat_at, last_interaction_at,
    level, level_label
FROM profiles
