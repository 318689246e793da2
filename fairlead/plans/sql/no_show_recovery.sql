-- uses: ranked_leads
SELECT
    row_number() OVER (ORDER BY lead_order)::INTEGER AS position,
    member_id, composite_score, lead_class, life_moment, no_show
FROM ranked_leads
WHERE no_show
QUALIFY position <= 15
