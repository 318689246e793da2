-- uses: weekly_clocks as clocks, ranked_leads
SELECT
    as_of, member_id, lead_order, lead_class,
    score_freshness, score_intent, score_completeness, composite_score
FROM ranked_leads
