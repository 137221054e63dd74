WITH RECURSIVE dense AS (
    SELECT * FROM (
        SELECT city, floor(250 * latitude::DOUBLE)::INT AS cell_row,
            floor(250 * longitude::DOUBLE)::INT AS cell_col, count(*) AS records
        FROM incidents WHERE located GROUP BY ALL
    )
    WINDOW whole_city AS (PARTITION BY city)
    QUALIFY 2 * records * count(*) OVER whole_city >= 3 * sum(records) OVER whole_city
),
touching AS (
    SELECT a.city, [a.cell_row, a.cell_col] AS cell, [b.cell_row, b.cell_col] AS other
    FROM dense a JOIN dense b
        ON a.city = b.city AND abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
),
reached AS (
    SELECT city, cell, cell AS origin FROM touching GROUP BY ALL HAVING min(other) = cell
    UNION
    SELECT city, other, origin FROM reached JOIN touching USING (city, cell)
),
regions AS (
    SELECT city, cell[1] AS cell_row, cell[2] AS cell_col, min(origin) AS region
    FROM reached GROUP BY ALL
)
SELECT dense.*, region[1] AS region_row, region[2] AS region_col,
    count(*) OVER whole_region AS region_cells,
    (sum(records) OVER whole_region)::BIGINT AS region_records
FROM dense JOIN regions USING (city, cell_row, cell_col)
WINDOW whole_region AS (PARTITION BY city, region)
