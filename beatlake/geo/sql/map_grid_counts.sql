WITH by_type AS (
    SELECT city, cells_per_degree, floor(latitude::DOUBLE * cells_per_degree)::INT AS cell_row,
        floor(longitude::DOUBLE * cells_per_degree)::INT AS cell_col, folded_type, count(*) AS n
    FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM incidents WHERE located)
    GROUP BY ALL
)
SELECT city, cells_per_degree, cell_row, cell_col, sum(n)::BIGINT AS records,
    first(folded_type ORDER BY n DESC, folded_type) FILTER (folded_type IS NOT NULL) AS top_type
FROM by_type GROUP BY ALL
