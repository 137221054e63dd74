WITH counted AS (
    SELECT later.n, count(*) AS found
    FROM placed_offenses later JOIN placed_offenses earlier USING (type)
    WHERE earlier.time < later.time AND earlier.time >= later.time - INTERVAL 168 HOUR
        AND (later.x - earlier.x) * (later.x - earlier.x)
            + (later.y - earlier.y) * (later.y - earlier.y) <= 250000
    GROUP BY ALL
)
SELECT type, year(time)::INT AS yr, count(*) AS records, count(found) AS near_repeats,
    coalesce(sum(found), 0)::BIGINT AS forerunners, count(found) / count(*) AS near_repeat_rate
FROM placed_offenses LEFT JOIN counted USING (n) GROUP BY ALL
