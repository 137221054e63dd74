WITH RECURSIVE baskets AS (
    SELECT list_sort(list_distinct(regexp_extract_all(mocodes, '[^\pZ\t-\r\x{85}]+'))) AS items
    FROM incidents_b WHERE len(items) > 0
),
total AS (SELECT count(*) AS n FROM baskets),
frequent (members, records) AS (
    SELECT []::VARCHAR[], n FROM total
    UNION ALL
    SELECT list_append(members, item), count(*)
    FROM (SELECT members, unnest(items) AS item FROM frequent JOIN baskets ON list_has_all(items, members))
    WHERE coalesce(item > members[-1], true)
    GROUP BY members, item
    HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT n FROM total)
)
SELECT array_to_string(members, ' ') AS codes, len(members)::INT AS set_size, records,
    records / (SELECT n FROM total) AS support
FROM frequent WHERE len(members) > 0
