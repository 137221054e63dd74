SELECT *, records / sum(records) OVER (PARTITION BY city) AS share
FROM (
    SELECT city, (dayofweek(time) + 1)::INT AS day_of_week, hour_of_day, count(*) AS records
    FROM incidents GROUP BY ALL
)
