WITH counts AS (
    SELECT city, folded_type AS type, trunc_to_mon, count(time) AS records
    FROM (SELECT DISTINCT city, folded_type FROM incidents WHERE listed AND type IS NOT NULL)
    JOIN listed_months USING (city)
    LEFT JOIN incidents USING (city, folded_type, trunc_to_mon)
    GROUP BY city, folded_type, trunc_to_mon
)
SELECT *, lag(records, 12) OVER in_order AS year_before,
    (records - year_before) / nullif(year_before, 0) AS growth,
    if(row_number() OVER in_order >= 12, sum(records) OVER (in_order ROWS 11 PRECEDING), NULL)::BIGINT
        AS trailing_12
FROM counts
WINDOW in_order AS (PARTITION BY city, type ORDER BY trunc_to_mon)
