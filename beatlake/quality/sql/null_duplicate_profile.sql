WITH sizes (table_name, total_rows, distinct_rows) AS (
    SELECT 'reports_a', count(*), count(DISTINCT t) FROM reports_a t
    UNION ALL SELECT 'reports_b', count(*), count(DISTINCT t) FROM reports_b t
    UNION ALL SELECT 'reports_c', count(*), count(DISTINCT t) FROM reports_c t
),
measured AS (
    SELECT 'reports_a' AS table_name, [
        count(COLUMNS(*)),
        count(nullif(regexp_replace(COLUMNS(*)::VARCHAR, '^[\pZ\t-\r\x{85}]+', ''), '')),
        count(DISTINCT COLUMNS(*))
    ] FROM reports_a
    UNION ALL BY NAME
    SELECT 'reports_b' AS table_name, [
        count(COLUMNS(*)),
        count(nullif(regexp_replace(COLUMNS(*)::VARCHAR, '^[\pZ\t-\r\x{85}]+', ''), '')),
        count(DISTINCT COLUMNS(*))
    ] FROM reports_b
    UNION ALL BY NAME
    SELECT 'reports_c' AS table_name, [
        count(COLUMNS(*)),
        count(nullif(regexp_replace(COLUMNS(*)::VARCHAR, '^[\pZ\t-\r\x{85}]+', ''), '')),
        count(DISTINCT COLUMNS(*))
    ] FROM reports_c
)
SELECT table_name, column_name, total_rows, total_rows - distinct_rows AS repeated_rows,
    total_rows - counts[1] AS null_rows, counts[1] - counts[2] AS blank_rows,
    counts[3] AS distinct_values
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
JOIN sizes USING (table_name)
