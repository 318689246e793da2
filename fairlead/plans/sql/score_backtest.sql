-- uses: responses
SELECT
    *,
    responders / leads AS response_rate,
    response_rate / nullif(sum(responders) OVER week / sum(leads) OVER week, 0) AS lift
FROM (
    SELECT as_of, lead_class, count(*) AS leads, count(*) FILTER (responded) AS responders
    FROM responses
    GROUP BY as_of, lead_class
)
WINDOW week AS (PARTITION BY as_of)
