WITH RECURSIVE streets AS MATERIALIZED (
    SELECT city, name, count(*) AS records
    FROM (SELECT city, upper(street) AS name FROM incidents)
    WHERE length(name) >= 6 AND name <> 'UNKNOWN'
    GROUP BY city, name
),
-- One edit leaves either the first or the last three of six or more characters as they are.
ends AS MATERIALIZED (
    SELECT *, unnest(['^' || left(name, 3), right(name, 3) || '$']) AS kept FROM streets
),
pairs AS MATERIALIZED (
    SELECT rare.city, rare.name, usual.name AS other, usual.records
    FROM ends rare JOIN ends usual USING (city, kept)
    WHERE usual.records >= 5 * rare.records AND abs(length(rare.name) - length(usual.name)) <= 1
),
pointers AS MATERIALIZED (
    SELECT city, name, first(other ORDER BY records DESC, other) AS target
    FROM pairs
    WHERE list_bool_or([
        name[:i - 1] = other[:i - 1]
            AND (name[i + 1:] IN (other[i + 1:], other[i:]) OR name[i:] = other[i + 1:])
        FOR i IN generate_series(1, length(name) + 1)
    ])
    GROUP BY ALL
),
chains AS (
    SELECT city, name, target, 1 AS hops FROM pointers
    UNION ALL
    SELECT c.city, c.name, p.target, c.hops + 1
    FROM chains c JOIN pointers p ON p.city = c.city AND p.name = c.target
)
SELECT city, name AS street, records, coalesce(arg_max(target, hops), name) AS canonical,
    coalesce(max(hops), 0) AS hops
FROM streets LEFT JOIN chains USING (city, name)
GROUP BY city, name, records
