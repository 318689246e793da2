-- uses: visits
WITH named AS (
    SELECT DISTINCT
        event_code,
        key AS member_id,
        regexp_replace(split_part(entry, '¤', 1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            AS interest
    FROM (SELECT *, unnest(string_split(field_interests, ';')) AS entry FROM registration_rows)
)
SELECT
    event_code,
    row_number() OVER (PARTITION BY event_code ORDER BY count(*) DESC, interest)::INTEGER
        AS position,
    interest,
    count(*) AS members,
    count(*) FILTER (came) AS attendees,
    count(*) / any_value(audience) AS share
FROM named
JOIN (SELECT *, count(*) OVER (PARTITION BY event_code) AS audience FROM visits)
    USING (event_code, member_id)
WHERE interest NOT IN ('', '(Vide)')
GROUP BY event_code, interest
QUALIFY position <= 5
