WITH tested AS (
    SELECT city, yr, dayofyear(make_date(yr, 12, 31)) AS days,
        dayofyear(time) = 1 AS new_year, day(time) = 1 AS first_of_month,
        clock = 0 AS midnight, clock = 1200 AS noon
    FROM incidents
)
SELECT city, yr, placeholder, count(*) AS judged, count(*) FILTER (applies) AS records,
    records / judged
        * CASE placeholder WHEN 'new_year' THEN days WHEN 'first_of_month' THEN days / 12 ELSE 1440 END
        AS excess
FROM (UNPIVOT tested ON new_year, first_of_month, midnight, noon INTO NAME placeholder VALUE applies)
GROUP BY city, yr, days, placeholder
