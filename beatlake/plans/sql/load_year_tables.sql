SELECT city_slug || '_' || yr || '_part' AS table_name, trunc_to_mon, count(*) AS records,
    count(DISTINCT id) AS distinct_ids, min(time) AS first_time, max(time) AS last_time
FROM incidents WHERE yr BETWEEN 2001 AND 2022 GROUP BY ALL
