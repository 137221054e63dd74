WITH sampled AS (
    SELECT file_path, generate_subscripts(fields, 1) AS position, unnest(fields) AS text
    FROM export_records WHERE record_no <= 1000
)
SELECT h.file_path, h.position, nullif(raw_name, '') AS column_name,
    CASE
        WHEN count(text) = 0 THEN 'string'
        WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+(\.\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM header_fields h
LEFT JOIN sampled s ON s.file_path = h.file_path AND s.position = h.position AND text <> ''
GROUP BY h.file_path, h.position, raw_name
