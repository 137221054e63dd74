SELECT city, regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS records, min(text) AS example
FROM (
    SELECT 'Arvenport' AS city, date_text AS text
    FROM reports_a ANTI JOIN twelve_hour_dates d ON d.text = date_text
    UNION ALL
    SELECT 'Bel Tarrow', date_occ FROM reports_b ANTI JOIN twelve_hour_dates d ON d.text = date_occ
    UNION ALL
    SELECT 'Corvanth', go_report_date FROM reports_c ANTI JOIN short_dates d ON d.text = go_report_date
)
WHERE text IS NOT NULL
GROUP BY 1, 2
