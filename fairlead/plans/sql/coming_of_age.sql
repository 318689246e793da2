-- uses: scored
SELECT born.value::DATE + 6575 AS contactable_on, life_moment, count(*) AS new_leads
FROM scored JOIN clean_times AS born ON born.raw = birth_date
WHERE consent AND active AND days_old BETWEEN 6575 - 90 AND 6574
GROUP BY ALL
