-- uses: message_rows, typed_campaigns
SELECT
    journey_id,
    count(DISTINCT message_id) AS sent,
    count(DISTINCT message_id) FILTER (opened) AS opened,
    count(DISTINCT message_id) FILTER (clicked) AS clicked,
    count(DISTINCT message_id) FILTER (unsubscribed) AS unsubscribed,
    count(DISTINCT key) AS recipients,
    any_value(reported_sends) AS reported_sends,
    any_value(reported_clicks) AS reported_clicks
FROM (FROM message_rows WHERE season = '25/26')
FULL JOIN (
    SELECT journey_id, sum(sends) AS reported_sends, sum(unique_clicks) AS reported_clicks
    FROM typed_campaigns
    GROUP BY journey_id
) USING (journey_id)
WHERE journey_id IS NOT NULL
GROUP BY journey_id
