WITH by_type AS (
    SELECT city, yr, upper(street) AS street, folded_type, count(*) AS n FROM incidents GROUP BY ALL
)
SELECT city, yr,
    (row_number() OVER (PARTITION BY city, yr ORDER BY sum(n) DESC, street))::INT AS place,
    street, sum(n)::BIGINT AS records,
    first(folded_type ORDER BY n DESC, folded_type) FILTER (folded_type IS NOT NULL) AS top_type
FROM by_type WHERE street NOT IN ('', 'UNKNOWN') GROUP BY city, yr, street QUALIFY place <= 10
