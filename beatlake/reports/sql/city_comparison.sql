WITH counts AS (
    SELECT city, trunc_to_mon, count(time) AS records
    FROM listed_months LEFT JOIN incidents USING (city, trunc_to_mon)
    WHERE year(trunc_to_mon) BETWEEN 2015 AND 2018
    GROUP BY ALL
)
SELECT *,
    100000 * records / (
        SELECT sum(population) FROM police_areas a WHERE a.city = counts.city AND population > 0
    ) AS per_100k,
    records / nullif(avg(records) OVER (PARTITION BY city), 0) AS level_index
FROM counts
