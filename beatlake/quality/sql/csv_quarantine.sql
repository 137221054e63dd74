SELECT file_path, line_no,
    CASE
        WHEN open_quote THEN 'open_quote'
        WHEN len(fields) <> cardinality(cell) THEN 'field_count'
        WHEN first_unfit IS NOT NULL THEN 'bad_value'
        WHEN date_text IS NULL THEN 'no_date'
        WHEN time IS NULL THEN 'bad_date'
    END AS reason,
    if(reason = 'bad_value', first_unfit, NULL)::INT AS bad_position,
    line_text
FROM typed_records WHERE reason IS NOT NULL
