-- uses: ranked_leads, shared_contact_groups
SELECT
    member_id, lead_order, lead_class, composite_score,
    count(*) OVER (PARTITION BY group_id) - 1 AS duplicates
FROM ranked_leads JOIN shared_contact_groups USING (member_id)
WHERE group_id NOT IN (
    SELECT group_id
    FROM shared_contact_groups AS grouped JOIN message_rows ON key = grouped.member_id
    WHERE unsubscribed
)
QUALIFY lead_order = min(lead_order) OVER (PARTITION BY group_id)
