WITH dated AS (
    SELECT city_slug, year(time)::INT AS yr, month(time)::INT AS mon, file_path,
        (time, content) AS record,
        max(file_path) OVER (PARTITION BY city_slug, date_trunc('month', time)) AS last_file
    FROM typed_records JOIN cities USING (city_slug)
    WHERE time IS NOT NULL
)
SELECT city_slug, yr, mon, count(DISTINCT file_path) AS exports, count(*) AS records,
    count(DISTINCT record) AS distinct_records, last_file,
    count(DISTINCT record) - count(DISTINCT record) FILTER (file_path = last_file)
        AS lost_if_overwritten
FROM dated GROUP BY ALL HAVING count(DISTINCT file_path) > 1
