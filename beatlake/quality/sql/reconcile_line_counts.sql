SELECT file_path, count(*) AS line_count, count(record_no) AS rows_read, count(time) AS rows_dated,
    line_count - 1 = rows_read AS balanced, rows_read > 0 AND rows_dated = 0 AS nothing_dated
FROM export_lines l LEFT JOIN typed_records USING (file_path, line_no)
WHERE l.city_slug <> 'dun_merrow'
GROUP BY file_path
