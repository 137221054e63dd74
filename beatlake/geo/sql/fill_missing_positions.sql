WITH placed AS (
    SELECT id, time AS time_stamp, address AS block, area AS beat, located,
        latitude::DOUBLE AS y, longitude::DOUBLE AS x
    FROM incidents WHERE city = 'Arvenport'
),
blocks AS (
    SELECT block, count(*) AS n, median(y) AS y, median(x) AS x
    FROM placed WHERE located AND regexp_matches(block, '[^\pZ\t-\r\x{85}]') GROUP BY block
),
beats AS (
    SELECT beat, count(*) AS n, median(y) AS y, median(x) AS x
    FROM placed WHERE located AND regexp_matches(beat, '[^\pZ\t-\r\x{85}]') GROUP BY beat
)
SELECT id, time_stamp, block, beat,
    CASE WHEN blocks.n > 0 THEN 'block' WHEN beats.n > 0 THEN 'beat' ELSE 'none' END AS filled_from,
    coalesce(blocks.n, beats.n, 0) AS donors,
    coalesce(blocks.y, beats.y) AS latitude, coalesce(blocks.x, beats.x) AS longitude
FROM placed LEFT JOIN blocks USING (block) LEFT JOIN beats USING (beat)
WHERE NOT located
