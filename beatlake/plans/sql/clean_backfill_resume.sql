WITH calendar AS (
    SELECT city, unnest(generate_series(DATE '2001-01-01', DATE '2022-12-01', INTERVAL 1 MONTH))
        AS trunc_to_mon
    FROM cities
)
SELECT city, year(trunc_to_mon)::INT AS yr, strftime(trunc_to_mon, '%m') AS zmonth,
    if(count(time) > 0, 'cleaned', 'skipped') AS outcome,
    coalesce(sum(copies), 0)::BIGINT AS rows_in, count(time) AS rows_out
FROM calendar LEFT JOIN incidents USING (city, trunc_to_mon)
GROUP BY city, trunc_to_mon
