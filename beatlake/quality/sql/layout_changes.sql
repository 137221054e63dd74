WITH successions AS (
    SELECT city_slug, file_path, lag(file_path) OVER (
        PARTITION BY city_slug ORDER BY split_part(file_path, '/', -1)[:-5], file_path
    ) AS previous_file
    FROM exports QUALIFY previous_file IS NOT NULL
)
SELECT s.city_slug, s.file_path, s.previous_file,
    if(min(h.file_path) = s.file_path, 'added', 'removed') AS change,
    h.raw_name AS column_name, min(h.position) AS position
FROM successions s JOIN header_fields h ON h.file_path IN (s.file_path, s.previous_file)
GROUP BY s.city_slug, s.file_path, s.previous_file, h.raw_name
HAVING count(DISTINCT h.file_path) = 1
