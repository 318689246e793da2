-- uses: clean_keys
SELECT
    messages.* REPLACE (
        coalesce(lower(opened) = 'true', false) AS opened,
        coalesce(lower(clicked) = 'true', false) AS clicked,
        coalesce(lower(unsubscribed) = 'true', false) AS unsubscribed
    ),
    key
FROM messages LEFT JOIN clean_keys ON raw = member_id
