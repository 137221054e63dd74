WITH texts (column_name, raw) AS (
    SELECT 'address', address FROM reports_b
    UNION ALL SELECT 'cross_street', cross_street FROM reports_b
    UNION ALL SELECT 'nibrs_ucr_description', nibrs_ucr_description FROM reports_c
    UNION ALL SELECT 'go_location', go_location FROM reports_c
),
tidied AS (
    SELECT *, trim(regexp_replace(raw, '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ') AS tidy_value
    FROM texts WHERE raw IS NOT NULL
)
SELECT column_name, tidy_value, count(*) AS records,
    count(*) FILTER (raw <> tidy_value) AS changed_rows, count(DISTINCT raw) AS spellings
FROM tidied GROUP BY ALL
