WITH rates AS (
    SELECT city, area, yr, count(*) AS records, population,
        if(population > 0, 1000 * count(*) / population, NULL) AS per_1000
    FROM incidents LEFT JOIN police_areas USING (city, area)
    GROUP BY city, area, yr, population
)
SELECT *, per_1000 / (
    SELECT 1000 * sum(records) / sum(population) FROM rates other
    WHERE other.city = rates.city AND other.yr = rates.yr AND other.per_1000 IS NOT NULL
) AS vs_city
FROM rates
