SELECT
    unnest(['0-7d', '8-30d', '31-90d', '91-365d', '365d+']) AS recency_bucket,
    unnest([1, 2, 3, 4, 5]) AS position
