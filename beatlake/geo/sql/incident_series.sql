WITH RECURSIVE links AS (
    SELECT a.n, b.n AS other
    FROM placed_offenses a JOIN placed_offenses b USING (type)
    WHERE b.time BETWEEN a.time - INTERVAL 168 HOUR AND a.time + INTERVAL 168 HOUR
        AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 250000
),
reached AS (
    SELECT n, n AS origin FROM links GROUP BY n HAVING min(other) = n
    UNION
    SELECT other, origin FROM reached JOIN links USING (n)
)
SELECT type, min(time) AS first_time, arg_min(x, n) AS first_x, arg_min(y, n) AS first_y,
    max(time) AS last_time, count(*) AS records, count(DISTINCT beat) AS beats
FROM placed_offenses JOIN (SELECT n, min(origin) AS series FROM reached GROUP BY n) USING (n)
GROUP BY type, series HAVING count(*) >= 3
