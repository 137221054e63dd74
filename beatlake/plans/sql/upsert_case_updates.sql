WITH versions AS (
    SELECT *, false AS from_update FROM reports_a UNION ALL SELECT *, true FROM updates_a
)
SELECT case_number, time AS time_stamp, primary_type, beat, arrest, updated_on,
    CASE
        WHEN NOT from_update THEN 'kept'
        WHEN bool_and(from_update) OVER (PARTITION BY case_number) THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM versions LEFT JOIN twelve_hour_dates ON text = date_text
WHERE case_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY case_number
    ORDER BY updated_on DESC NULLS LAST, from_update DESC, date_text DESC NULLS LAST,
        primary_type DESC NULLS LAST, beat DESC NULLS LAST, arrest DESC NULLS LAST
) = 1
