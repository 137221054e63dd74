WITH edits AS (
    SELECT case_number, updated_on, primary_type, beat, arrest
    FROM (FROM reports_a UNION ALL FROM updates_a)
    WHERE case_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_number, updated_on
        ORDER BY primary_type DESC NULLS LAST, beat DESC NULLS LAST, arrest DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM edits
    WINDOW in_order AS (PARTITION BY case_number ORDER BY updated_on NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
        OR primary_type IS DISTINCT FROM lag(primary_type) OVER in_order
        OR beat IS DISTINCT FROM lag(beat) OVER in_order
        OR arrest IS DISTINCT FROM lag(arrest) OVER in_order
)
SELECT case_number, (row_number() OVER in_order)::INT AS version_no, primary_type, beat, arrest,
    updated_on AS valid_from, lead(updated_on) OVER in_order AS valid_to,
    lead(case_number) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY case_number ORDER BY updated_on NULLS FIRST)
