WITH entries AS (
    SELECT city, yr, copies AS dated, 0 AS declared,
        if(report_year IS DISTINCT FROM yr, copies, 0) AS disagreeing
    FROM incidents
    UNION ALL
    SELECT city, report_year, 0, copies, 0 FROM incidents WHERE report_year IS NOT NULL
)
SELECT city, yr, sum(dated)::BIGINT AS dated_rows,
    sum(declared) FILTER (city = 'Arvenport')::BIGINT AS declared_rows,
    sum(disagreeing) FILTER (city = 'Arvenport')::BIGINT AS disagreeing_rows,
    yr BETWEEN first_year AND last_year AS listed
FROM entries JOIN cities USING (city) GROUP BY ALL
