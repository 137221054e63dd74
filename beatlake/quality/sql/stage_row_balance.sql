WITH raw (city, raw_rows, with_text) AS (
    SELECT 'Arvenport', count(*), count(date_text) FROM reports_a
    UNION ALL SELECT 'Bel Tarrow', count(*), count(date_occ) FROM reports_b
    UNION ALL SELECT 'Corvanth', count(*), count(go_report_date) FROM reports_c
)
SELECT city, raw_rows, raw_rows - with_text AS null_date,
    (with_text - coalesce(sum(copies), 0))::BIGINT AS bad_date,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
    count(*) FILTER (NOT listed) AS unlisted_year, count(*) FILTER (listed) AS staged
FROM raw LEFT JOIN incidents USING (city)
GROUP BY city, raw_rows, with_text
