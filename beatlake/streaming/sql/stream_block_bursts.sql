WITH marked AS (
    SELECT block, time, arrest,
        time > lag(time) OVER (PARTITION BY block ORDER BY time) + INTERVAL 72 HOUR AS starts_anew
    FROM dated_a WHERE block IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY block ORDER BY time) AS burst
    FROM marked
)
SELECT block, min(time) AS first_time, max(time) AS last_time, count(*) AS records,
    count(*) FILTER (arrest) AS arrests
FROM numbered GROUP BY block, burst HAVING count(*) >= 3
