WITH cells_of_incidents AS (
    FROM (
        SELECT 'Arvenport' AS city, row_number() OVER () AS n, COLUMNS(* EXCLUDE (copies))::VARCHAR
        FROM incidents_a
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (city, n))))
    UNION ALL FROM (
        SELECT 'Bel Tarrow' AS city, row_number() OVER () AS n, COLUMNS(* EXCLUDE (copies))::VARCHAR
        FROM incidents_b
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (city, n))))
    UNION ALL FROM (
        SELECT 'Corvanth' AS city, row_number() OVER () AS n, COLUMNS(* EXCLUDE (copies))::VARCHAR
        FROM incidents_c
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (city, n))))
),
listed_values AS (
    SELECT city, list(name ORDER BY name) AS names, list(value ORDER BY name) AS texts
    FROM cells_of_incidents GROUP BY city, n
),
alike AS (
    SELECT city, names[i] AS name, texts[:i - 1] || texts[i + 1:] AS others, count(*) AS size
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM listed_values)
    GROUP BY 1, 2, 3
)
SELECT city, if(name = 'time', 'timestamp', name) AS column_name, sum(size)::BIGINT AS records,
    sum(size - 1)::BIGINT AS surplus
FROM alike WHERE size > 1 GROUP BY 1, 2
