-- uses: ranked_leads
SELECT lead_order::INTEGER AS position, member_id, composite_score, lead_class, life_moment, no_show
FROM ranked_leads
WHERE lead_class = 'A' AND lead_order <= 15
