-- uses: ranked_leads
SELECT
    member_id, lead_order, lead_class, composite_score, life_moment, estimated_age, recency_bucket,
    region, level_label, no_show
FROM ranked_leads
