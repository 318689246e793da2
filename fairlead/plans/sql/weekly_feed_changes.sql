-- uses: weekly_score_history
SELECT
    member_id,
    CASE
        WHEN later.lead_class IS NULL THEN 'withdrawn'
        WHEN later.lead_class != 'A' THEN 'demoted'
        WHEN earlier.lead_class = 'A' THEN 'stayed'
        ELSE 'entered'
    END AS change,
    earlier.lead_order AS old_order,
    later.lead_order AS new_order,
    earlier.composite_score AS old_score,
    later.composite_score AS new_score
FROM (FROM weekly_score_history WHERE as_of = TIMESTAMP '2026-04-27 12:00:00') AS earlier
FULL JOIN (FROM weekly_score_history WHERE as_of = TIMESTAMP '2026-05-04 12:00:00') AS later
    USING (member_id)
WHERE earlier.lead_class = 'A' OR later.lead_class = 'A'
