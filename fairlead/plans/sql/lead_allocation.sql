-- uses: activate_leads, delivery_rows
WITH wishes AS (
    SELECT DISTINCT order_id, buyer_id, quota, unnest(regions) AS region
    FROM buyer_orders
    WHERE quota > 0
        AND coalesce(starts_on <= '2026-05-04', true) AND coalesce(ends_on >= '2026-05-04', true)
),
quotas AS (
    SELECT buyer_id, region, exclusive IS TRUE AS is_exclusive, sum(quota)::BIGINT AS quota
    FROM wishes JOIN buyers USING (buyer_id)
    GROUP BY ALL
),
open_leads AS (
    SELECT member_id, region, lead_order
    FROM activate_leads AS lead
    WHERE lead_class = 'A'
        AND NOT EXISTS (FROM delivery_rows WHERE key = lead.member_id AND exclusive)
),
fresh AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY lead_order) AS place
    FROM open_leads AS lead
    WHERE NOT EXISTS (FROM delivery_rows WHERE key = lead.member_id)
),
turns AS (
    SELECT buyer_id, region, row_number() OVER (PARTITION BY region ORDER BY place, buyer_id) AS slot
    FROM quotas JOIN fresh USING (region)
    WHERE is_exclusive AND place <= quota
),
dealt AS (SELECT * FROM fresh JOIN turns USING (region) WHERE place = slot)
SELECT buyer_id, member_id, region, lead_order, true AS exclusive FROM dealt
UNION ALL
SELECT buyer_id, member_id, region, lead_order, false
FROM open_leads AS lead JOIN quotas USING (region)
WHERE NOT is_exclusive
    AND member_id NOT IN (SELECT member_id FROM dealt)
    AND NOT EXISTS (
        FROM delivery_rows AS past WHERE key = lead.member_id AND past.buyer_id = quotas.buyer_id
    )
QUALIFY row_number() OVER (PARTITION BY buyer_id, region ORDER BY lead_order) <= quota
