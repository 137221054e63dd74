SELECT city, id, count(*) AS records, min(time) AS first_time, max(time) AS last_time,
    count(DISTINCT lower(type)) AS distinct_types
FROM incidents WHERE listed AND id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
