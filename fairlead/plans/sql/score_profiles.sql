-- uses: scored
SELECT member_id, score_freshness, score_intent, score_completeness, composite_score FROM scored
