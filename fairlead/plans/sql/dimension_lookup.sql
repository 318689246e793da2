-- uses: dimension_rows
SELECT dimension, key AS id, min(label) AS label, count(DISTINCT label) AS label_count
FROM dimension_rows
WHERE key IS NOT NULL
GROUP BY dimension, key
