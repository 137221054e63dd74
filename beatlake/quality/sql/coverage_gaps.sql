WITH reported AS (
    SELECT DISTINCT city, area, time::DATE AS on_day FROM incidents WHERE listed AND area IS NOT NULL
),
empty_days AS (
    SELECT city, area, on_day,
        on_day - (row_number() OVER (PARTITION BY city, area ORDER BY on_day))::INT AS run
    FROM (SELECT DISTINCT city, area FROM reported)
    JOIN listed_days USING (city)
    ANTI JOIN reported USING (city, area, on_day)
)
SELECT city, area, min(on_day) AS first_day, max(on_day) AS last_day, count(*)::INT AS gap_days
FROM empty_days GROUP BY city, area, run HAVING count(*) >= 5
