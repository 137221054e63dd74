WITH ids AS (SELECT city_slug, id, count(*) AS n FROM incidents WHERE listed GROUP BY ALL),
results (model, column_name, check_name, rows_checked, failures) AS (
    SELECT 'stg_corvanth', 'id', 'unique', sum(n), count(id) FILTER (n > 1)
    FROM ids WHERE city_slug = 'corvanth'
    UNION ALL
    SELECT 'stg_bel_tarrow', 'id', 'unique', sum(n), count(id) FILTER (n > 1)
    FROM ids WHERE city_slug = 'bel_tarrow'
    UNION ALL
    SELECT 'stg_bel_tarrow', 'id', 'not_null', sum(n), sum(n) FILTER (id IS NULL)
    FROM ids WHERE city_slug = 'bel_tarrow'
    UNION ALL
    SELECT 'mart_cities_per_month', 'trunc_to_mon', 'not_null', count(*),
        count(*) FILTER (trunc_to_mon IS NULL)
    FROM monthly_mart
)
SELECT model, column_name, check_name, coalesce(rows_checked, 0)::BIGINT AS rows_checked,
    coalesce(failures, 0)::BIGINT AS failures, coalesce(failures, 0) = 0 AS passed
FROM results
