WITH rings AS (
    SELECT city, area, [p.lon FOR p IN boundary] AS xs, [p.lat FOR p IN boundary] AS ys
    FROM police_areas
    WHERE len(boundary) >= 3
        AND list_bool_and([coalesce(isfinite(p.lon) AND isfinite(p.lat), false) FOR p IN boundary])
),
points AS (
    SELECT city, area AS recorded_area, longitude::DOUBLE AS x, latitude::DOUBLE AS y
    FROM incidents WHERE located
),
edges AS (
    SELECT p.city, x, y, area, unnest(xs) AS x1, unnest(ys) AS y1,
        unnest(xs[2:] || xs[:1]) AS x2, unnest(ys[2:] || ys[:1]) AS y2
    FROM (SELECT DISTINCT city, x, y FROM points) p
    JOIN rings r ON r.city = p.city AND y BETWEEN list_min(ys) AND list_max(ys)
),
holders AS (
    SELECT city, x, y, area FROM edges GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        OR bool_or(
            (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
        )
)
SELECT city, recorded_area, found_area, count(*) AS records
FROM points
LEFT JOIN (SELECT city, x, y, min(area) AS found_area FROM holders GROUP BY ALL) USING (city, x, y)
GROUP BY ALL
