-- uses: classes, buckets, selected
SELECT selection, 'class' AS chart, lead_class AS label, count(member_id) AS leads
FROM (FROM selections, classes) LEFT JOIN selected USING (selection, lead_class)
GROUP BY selection, lead_class
UNION ALL
SELECT selection, 'recency', recency_bucket, count(member_id)
FROM (FROM selections, buckets)
LEFT JOIN (
    SELECT selection, member_id, coalesce(recency_bucket, '365d+') AS recency_bucket FROM selected
) USING (selection, recency_bucket)
GROUP BY selection, recency_bucket
UNION ALL
SELECT selection, 'life_moment', life_moment, count(*) FROM selected GROUP BY selection, life_moment
