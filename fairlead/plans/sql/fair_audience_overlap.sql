-- uses: visits
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY event_code) AS audience FROM visits)
SELECT
    event_code,
    row_number() OVER (PARTITION BY event_code ORDER BY overlap DESC, other_code)::INTEGER
        AS position,
    other_code,
    shared_members,
    overlap
FROM (
    SELECT
        a.event_code,
        b.event_code AS other_code,
        count(*) AS shared_members,
        count(*) / (any_value(a.audience + b.audience) - count(*)) AS overlap
    FROM sized AS a JOIN sized AS b ON a.member_id = b.member_id AND a.event_code != b.event_code
    GROUP BY a.event_code, b.event_code
)
QUALIFY position <= 5
