-- uses: scored
SELECT
    member_id,
    composite_score,
    r AS score_rank,
    CASE
        WHEN 100 * (r - 1) <= 55 * (n - 1) THEN 'C'
        WHEN 100 * (r - 1) <= 85 * (n - 1) THEN 'B'
        ELSE 'A'
    END AS lead_class
FROM (
    SELECT *, row_number() OVER (ORDER BY composite_score, member_id) AS r, count(*) OVER () AS n
    FROM scored
)
