WITH versions AS (
    SELECT *, false AS from_update, false AS restated FROM reports_a
    UNION ALL SELECT *, false, true FROM reports_a
    UNION ALL SELECT *, true, true FROM updates_a
),
current_cases AS (
    SELECT * FROM versions WHERE case_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_number, restated
        ORDER BY updated_on DESC NULLS LAST, from_update DESC, date_text DESC NULLS LAST,
            primary_type DESC NULLS LAST, beat DESC NULLS LAST, arrest DESC NULLS LAST
    ) = 1
),
placed AS (
    SELECT date_trunc('month', time)::TIMESTAMP AS trunc_to_mon, lower(primary_type) AS type,
        restated, arrest, count(*) OVER (PARTITION BY case_number, trunc_to_mon, type) = 1 AS moved
    FROM current_cases JOIN twelve_hour_dates ON text = date_text WHERE time IS NOT NULL
)
SELECT trunc_to_mon, type,
    count(*) FILTER (NOT restated) AS cases_before, count(*) FILTER (restated) AS cases_after,
    count(*) FILTER (moved AND restated) AS cases_in,
    count(*) FILTER (moved AND NOT restated) AS cases_out,
    count(*) FILTER (arrest AND NOT restated) AS arrests_before,
    count(*) FILTER (arrest AND restated) AS arrests_after
FROM placed GROUP BY ALL
