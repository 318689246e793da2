-- uses: buckets, ranked_leads
SELECT position, recency_bucket, count(member_id) AS leads
FROM buckets LEFT JOIN ranked_leads USING (recency_bucket)
GROUP BY position, recency_bucket
