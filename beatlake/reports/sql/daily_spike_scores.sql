WITH counts AS (
    SELECT d.city, on_day, count(time) AS records
    FROM listed_days d LEFT JOIN incidents i ON i.city = d.city AND i.time::DATE = on_day
    GROUP BY ALL
),
histories AS (
    SELECT *, if(count(*) OVER before = 28, list(records) OVER before, NULL) AS history
    FROM counts
    WINDOW before AS (PARTITION BY city ORDER BY on_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT city, on_day, records, list_avg(history) AS prior_mean, list_stddev_samp(history) AS prior_sd,
    if(list_min(history) < list_max(history), (records - prior_mean) / prior_sd, NULL) AS score
FROM histories
