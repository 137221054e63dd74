WITH dated AS (
    SELECT city, time, content, year(time) BETWEEN first_year AND last_year AS listed,
        regexp_matches(file_path, 'Addendum|Present') AS added
    FROM typed_records JOIN cities USING (city_slug) WHERE time IS NOT NULL
)
SELECT city, year(time)::INT AS yr, month(time)::INT AS mon,
    count(*) AS records, count(*) FILTER (added) AS added_records,
    if(bool_or(listed), count(DISTINCT (time, content)) FILTER (NOT added), NULL) AS mart_before,
    if(bool_or(listed), count(DISTINCT (time, content)), NULL) AS mart_after
FROM dated GROUP BY ALL
