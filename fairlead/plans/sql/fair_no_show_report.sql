-- uses: visits, profiles
SELECT
    event_code,
    level_label,
    count(*) AS registrants,
    count(*) FILTER (NOT came) AS no_shows,
    count(*) FILTER (
        NOT came AND eligible AND (email_opened OR email_clicked OR chatbot_sessions > 0)
    ) AS reengageable
FROM visits JOIN profiles USING (member_id)
WHERE event_code IN (SELECT event_code FROM visits WHERE came)
GROUP BY event_code, level_label
