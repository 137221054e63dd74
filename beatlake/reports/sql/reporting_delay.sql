WITH delays AS (
    SELECT year(i.time)::INT AS yr, crm_cd, (reported.time::DATE - i.time::DATE)::INT AS delay
    FROM incidents_b i LEFT JOIN twelve_hour_dates reported ON reported.text = i.date_rptd
)
SELECT yr, crm_cd, records, measured, over_30_days, list_avg(sorted) AS avg_days,
    sorted[(measured + 1) // 2] AS median_days, sorted[(9 * measured + 9) // 10] AS p90_days
FROM (
    SELECT yr, crm_cd, count(*) AS records, count(*) FILTER (delay >= 0) AS measured,
        count(*) FILTER (delay > 30) AS over_30_days,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS sorted
    FROM delays GROUP BY ALL
)
