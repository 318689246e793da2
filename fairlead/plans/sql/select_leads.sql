-- uses: selected
SELECT selection, member_id, lead_order, lead_class, composite_score FROM selected
