-- uses: registration_rows
SELECT event_code, key AS member_id, bool_or(came) AS came
FROM registration_rows
WHERE event_code IS NOT NULL AND key IS NOT NULL
GROUP BY event_code, key
