SELECT city, 'month' AS period, yr, mon, count(*) AS records,
    count(*) / day(last_day(make_date(yr, mon, 1))) AS per_day
FROM incidents GROUP BY city, yr, mon
UNION ALL
SELECT city, 'year', yr, NULL, count(*), count(*) / dayofyear(make_date(yr, 12, 31))
FROM incidents GROUP BY city, yr
UNION ALL
SELECT city, 'all', NULL, NULL, count(*), NULL FROM incidents GROUP BY city
