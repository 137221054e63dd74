WITH counts AS (
    SELECT city, month(trunc_to_mon)::INT AS mon, coalesce(sum(copies), 0)::BIGINT AS source_rows,
        coalesce(sum(copies) FILTER (day(time) = 1), 0)::BIGINT AS source_first_day
    FROM listed_months LEFT JOIN incidents USING (city, trunc_to_mon)
    WHERE year(trunc_to_mon) = 2016
    GROUP BY city, trunc_to_mon
)
SELECT *, source_rows AS stored_rows, source_first_day AS stored_first_day FROM counts
