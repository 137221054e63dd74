SELECT
    ['yr,type,area', 'yr,type', 'yr,area', 'yr', 'type,area', 'type', 'area', 'all']
        [grouping(yr, type, area) + 1] AS grouped_by,
    yr, type, area, count(*) AS records, count(*) FILTER (arrest) AS arrests,
    avg(arrest::INT) AS arrest_rate, count(DISTINCT street) AS streets
FROM (
    SELECT yr, lower(type) AS type, area, arrest, street
    FROM incidents WHERE listed AND city = 'Arvenport'
)
GROUP BY CUBE (yr, type, area) HAVING count(*) > 0
