-- uses: ranked_leads
SELECT member_id, lead_class, composite_score, life_moment, recency_bucket, no_show
FROM ranked_leads
