-- uses: clean_keys
SELECT registrations.*, key, coalesce(lower(showed_up) = 'true', false) AS came
FROM registrations LEFT JOIN clean_keys ON raw = member_id
