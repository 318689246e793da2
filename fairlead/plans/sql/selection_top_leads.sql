-- uses: selected
SELECT
    selection,
    row_number() OVER (PARTITION BY selection ORDER BY lead_order)::INTEGER AS position,
    member_id, lead_class, composite_score, score_freshness, score_intent, score_completeness,
    region, level_label, recency_bucket, no_show
FROM selected
QUALIFY position <= 20
