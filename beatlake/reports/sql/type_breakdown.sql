SELECT city, yr, folded_type AS type, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY city, yr) AS share,
    (rank() OVER (PARTITION BY city, yr ORDER BY count(*) DESC))::INT AS place
FROM incidents GROUP BY city, yr, folded_type
