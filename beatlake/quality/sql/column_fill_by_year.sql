WITH counted AS (
    SELECT 'Arvenport' AS city, year(time)::INT AS yr, count(COLUMNS(*)) FROM dated_a GROUP BY yr
    UNION ALL BY NAME
    SELECT 'Bel Tarrow' AS city, year(time)::INT AS yr, count(COLUMNS(*)) FROM dated_b GROUP BY yr
    UNION ALL BY NAME
    SELECT 'Corvanth' AS city, year(time)::INT AS yr, count(COLUMNS(*)) FROM dated_c GROUP BY yr
),
shares AS (
    SELECT city, yr, time AS records, column_name, filled_rows, filled_rows / time AS share
    FROM (
        UNPIVOT counted ON COLUMNS(* EXCLUDE (city, yr, time))
        INTO NAME column_name VALUE filled_rows
    )
)
SELECT s.*, s.share - earlier.share AS step
FROM shares s LEFT JOIN shares earlier
    ON earlier.city = s.city AND earlier.column_name = s.column_name AND earlier.yr = s.yr - 1
