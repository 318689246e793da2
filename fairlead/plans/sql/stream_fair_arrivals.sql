-- uses: registration_rows
SELECT
    event_code,
    time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(15 * back) AS window_start,
    count(*) AS arrivals
FROM
    (SELECT DISTINCT event_code, registration_id, arrived_at FROM registration_rows WHERE came),
    range(4) AS quarters(back)
WHERE event_code IS NOT NULL AND registration_id IS NOT NULL AND arrived_at IS NOT NULL
GROUP BY event_code, window_start
