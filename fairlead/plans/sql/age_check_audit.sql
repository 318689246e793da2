-- uses: accounts, clean_times
WITH stripped AS (
    SELECT
        member_id, as_of, value AS first_reading,
        regexp_replace(birth_date, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM accounts LEFT JOIN clean_times ON raw = birth_date
    WHERE eligible
),
readings AS (
    SELECT DISTINCT member_id, text, born, floor((epoch_us(as_of) - epoch_us(born)) / 864e8) AS days
    FROM stripped, unnest([
        first_reading,
        if(regexp_full_match(text, '\d\d?/\d\d?/\d{4}'),
           try_strptime(text, '%d/%m/%Y'), NULL),
        if(regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d'),
           try_strptime(text, '%Y-%m-%d %H:%M'), NULL),
        if(regexp_full_match(text, '\d\d?\.\d\d?\.\d{4}'),
           try_strptime(text, '%d.%m.%Y'), NULL),
        if(regexp_full_match(text, '\d\d?-\d\d?-\d{4}'),
           try_strptime(text, '%d-%m-%Y'), NULL)
    ]) AS each_reading (born)
)
SELECT
    member_id,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN count(born) = 0 THEN 'unreadable'
        WHEN bool_and(days >= 6575) THEN 'adult'
        WHEN bool_and(days < 6575) THEN 'minor'
        ELSE 'doubtful'
    END AS finding,
    count(born)::INT AS readings,
    min(trunc(days / 365.25))::BIGINT AS lowest_age,
    max(trunc(days / 365.25))::BIGINT AS highest_age
FROM readings
GROUP BY member_id, text
