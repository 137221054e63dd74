SELECT e.file_path, e.layout,
    replace(replace(e.file_path, 'raw/csv', 'raw/pq'), '.csv', '') AS parquet_path,
    count(line_no) AS records, coalesce(sum(filled_cells), 0)::BIGINT AS filled_cells
FROM exports e LEFT JOIN typed_records USING (file_path)
WHERE e.layout IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT file_path, NULL, NULL, NULL, NULL FROM exports WHERE layout IS NULL
