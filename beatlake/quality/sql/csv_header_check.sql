WITH compared AS (
    SELECT e.*, layout_names,
        list_position([
            lower(pair[1]) IS DISTINCT FROM lower(pair[2]) FOR pair IN list_zip(header, layout_names)
        ], true) AS difference
    FROM exports e LEFT JOIN layouts USING (layout)
)
SELECT file_path, c.layout, len(header)::INT AS header_fields,
    CASE
        WHEN c.layout IS NULL THEN 'no_layout'
        WHEN len(header) <> len(c.layout_names) THEN 'wrong_count'
        WHEN difference > 0 THEN 'renamed'
        ELSE 'ok'
    END AS verdict,
    if(c.layout IS NOT NULL AND difference > 0, difference, NULL)::INT AS first_difference,
    fitting.layout AS fitting_layout
FROM compared c
LEFT JOIN layouts fitting
    ON fitting.city_slug = c.city_slug AND len(fitting.layout_names) = len(header)
