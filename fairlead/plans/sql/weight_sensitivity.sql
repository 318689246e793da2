-- uses: ranked_leads
WITH scenarios(scenario, freshness, intent, completeness) AS (
    VALUES
        ('fresh', 55e-2, 30e-2, 15e-2),
        ('intent', 20e-2, 65e-2, 15e-2),
        ('complete', 25e-2, 35e-2, 40e-2)
),
reranked AS (
    SELECT
        scenario, lead_class, n,
        score_freshness * freshness + score_intent * intent + score_completeness * completeness
            AS score,
        row_number() OVER (PARTITION BY scenario ORDER BY round_even(score * 100, 0), member_id)
            AS r
    FROM ranked_leads, scenarios
)
SELECT
    scenario,
    lead_class AS old_class,
    CASE
        WHEN 100 * (r - 1) <= 55 * (n - 1) THEN 'C'
        WHEN 100 * (r - 1) <= 85 * (n - 1) THEN 'B'
        ELSE 'A'
    END AS new_class,
    count(*) AS leads
FROM reranked
GROUP BY ALL
