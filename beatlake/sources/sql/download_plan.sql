SELECT replace(lower(city), ' ', '_') AS city_slug,
    replace(replace(nullif(dataset, ''), ' ', '_'), ':', '') AS file_name,
    'raw/csv/' || city_slug || '/' || file_name || '.csv' AS csv_path,
    replace(replace(csv_path, 'raw/csv', 'raw/pq'), '.csv', '') AS parquet_path,
    nullif(download_url, '') AS download_url
FROM dataset_catalog
