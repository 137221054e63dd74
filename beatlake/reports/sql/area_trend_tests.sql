WITH counted AS (
    SELECT city, area, yr, mon, count(*) AS n
    FROM incidents WHERE listed AND area IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT city, area, yr, mon, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT city, area FROM counted)
    JOIN (SELECT DISTINCT city, yr, mon FROM counted) USING (city)
    LEFT JOIN counted USING (city, area, yr, mon)
),
scores AS (
    SELECT city, area, sum(sign(later.n - earlier.n)) AS rises
    FROM series earlier JOIN series later USING (city, area, mon)
    WHERE earlier.yr < later.yr GROUP BY ALL
),
variances AS (
    SELECT city, area, sum(side * k * (k - 1) * (2 * k + 5)) / 18 AS v
    FROM (
        SELECT city, area, 1 AS side, count(*) AS k FROM series GROUP BY city, area, mon
        UNION ALL SELECT city, area, -1, count(*) FROM series GROUP BY city, area, mon, n
    )
    GROUP BY ALL
)
SELECT city, area, records, coalesce(rises, 0)::INT AS score,
    if(v = 0, 0, (score - sign(score)) / sqrt(v)) AS z,
    CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM (SELECT city, area, sum(n)::BIGINT AS records FROM counted GROUP BY ALL)
JOIN variances USING (city, area) LEFT JOIN scores USING (city, area)
