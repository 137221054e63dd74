WITH endings AS (
    SELECT file_path, NOT arg_max(open_quote OR len(fields) < len(header), line_no) AS whole
    FROM exports JOIN export_records USING (file_path) GROUP BY ALL
),
dated AS (
    SELECT city, time, content, whole, year(time) BETWEEN first_year AND last_year AS listed
    FROM typed_records JOIN cities USING (city_slug) JOIN endings USING (file_path)
    WHERE time IS NOT NULL
)
SELECT city, year(time)::INT AS yr, month(time)::INT AS mon,
    count(*) AS records_before, count(*) FILTER (whole) AS records_after,
    if(bool_or(listed), count(DISTINCT (time, content)), NULL) AS mart_before,
    if(bool_or(listed), count(DISTINCT (time, content)) FILTER (whole), NULL) AS mart_after
FROM dated GROUP BY ALL
