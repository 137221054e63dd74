SELECT file_path, year(time)::INT AS yr, month(time)::INT AS mon, city_slug, count(*) AS records,
    min(time) AS first_time, max(time) AS last_time
FROM typed_records JOIN cities USING (city_slug)
WHERE time IS NOT NULL GROUP BY ALL
