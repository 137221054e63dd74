WITH expected AS (
    SELECT DISTINCT replace(lower(city), ' ', '_') AS city_slug,
        replace(replace(dataset, ' ', '_'), ':', '') AS file_name, true AS listed
    FROM dataset_catalog WHERE dataset <> ''
),
landed AS (
    SELECT e.city_slug, split_part(file_path, '/', -1)[:-5] AS file_name, file_path,
        count(line_no) AS records,
        arg_max(open_quote OR len(fields) < len(header), line_no) AS cut_off
    FROM exports e LEFT JOIN export_records USING (file_path)
    GROUP BY ALL
)
SELECT city_slug, file_name, file_path, listed IS NOT NULL AS in_catalog,
    coalesce(records, 0) AS records,
    CASE
        WHEN file_path IS NULL THEN 'missing'
        WHEN records = 0 THEN 'empty'
        WHEN cut_off THEN 'cut_off'
        ELSE 'ok'
    END AS state
FROM landed FULL JOIN expected USING (city_slug, file_name)
