SELECT date_trunc('month', i.time)::TIMESTAMP AS trunc_to_mon, count(*) AS records,
    count(*) FILTER (reported.time IS NULL OR year(reported.time) >= 2020) AS added_records,
    min(nullif(vict_age, 9999)) AS youngest_victim,
    avg(nullif(vict_age, 9999)) AS avg_victim_age,
    max(nullif(vict_age, 9999)) AS oldest_victim
FROM incidents_b i LEFT JOIN twelve_hour_dates reported ON reported.text = i.date_rptd
WHERE year(i.time) BETWEEN 2010 AND 2021
GROUP BY ALL
