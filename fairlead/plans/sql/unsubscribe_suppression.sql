-- uses: ranked_leads
WITH mail AS (
    SELECT *, min(sent_at) FILTER (unsubscribed) OVER (PARTITION BY key) AS unsubscribed_at
    FROM message_rows
)
SELECT
    key AS member_id,
    lead_class,
    unsubscribed_at,
    count(DISTINCT message_id) FILTER (sent_at > unsubscribed_at) AS later_messages
FROM mail JOIN ranked_leads ON ranked_leads.member_id = key
GROUP BY key, lead_class, unsubscribed_at
HAVING bool_or(unsubscribed)
