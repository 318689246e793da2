-- uses: scored
SELECT
    *,
    row_number() OVER (PARTITION BY as_of ORDER BY composite_score, member_id) AS r,
    count(*) OVER (PARTITION BY as_of) AS n,
    n - r + 1 AS lead_order,
    CASE
        WHEN 100 * (r - 1) <= 55 * (n - 1) THEN 'C'
        WHEN 100 * (r - 1) <= 85 * (n - 1) THEN 'B'
        ELSE 'A'
    END AS lead_class
FROM scored
WHERE eligible
