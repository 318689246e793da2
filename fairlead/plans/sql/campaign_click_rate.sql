-- uses: typed_campaigns
SELECT
    row_number() OVER (ORDER BY sum(sends) DESC, service)::INTEGER AS position,
    service,
    trunc(sum(sends))::BIGINT AS sent,
    round_even(sum(unique_clicks) / sum(sends) * 100 * 10, 0) / 10 AS click_rate
FROM typed_campaigns
WHERE service IS NOT NULL
GROUP BY service
HAVING sum(sends) > 0
QUALIFY position <= 6
