SELECT city, yr,
    (row_number() OVER (PARTITION BY city, yr ORDER BY count(*) DESC, day(time)))::INT AS place,
    day(time)::INT AS day_of_month, count(*) AS records
FROM incidents WHERE mon = 1 GROUP BY city, yr, day(time) QUALIFY place <= 20
