WITH staged AS (
    SELECT DISTINCT city, time, content, nullif(cell['Vict Age']::INT, 9999) AS age
    FROM typed_records JOIN cities USING (city_slug)
    WHERE year(time) BETWEEN first_year AND last_year
)
SELECT city, date_trunc('month', time)::TIMESTAMP AS trunc_to_mon, count(*) AS records,
    min(age) AS youngest_victim, avg(age) AS avg_victim_age, max(age) AS oldest_victim
FROM staged GROUP BY ALL
