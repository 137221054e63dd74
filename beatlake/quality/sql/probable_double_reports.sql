WITH reports AS (
    SELECT DISTINCT upper(trim(regexp_replace(block, '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ')) AS block,
        lower(primary_type) AS type, time AS time_stamp, case_number
    FROM dated_a WHERE case_number IS NOT NULL AND primary_type IS NOT NULL
)
SELECT block, type, time_stamp, case_number, earlier_case, seconds::INT AS seconds_apart
FROM (
    SELECT *, lag(case_number) OVER in_order AS earlier_case,
        date_diff('second', lag(time_stamp) OVER in_order, time_stamp) AS seconds
    FROM reports WHERE block <> ''
    WINDOW in_order AS (PARTITION BY block, type ORDER BY time_stamp, case_number)
)
WHERE earlier_case <> case_number AND seconds <= 1800
