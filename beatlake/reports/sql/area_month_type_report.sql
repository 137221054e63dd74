SELECT city, area, trunc_to_mon, folded_type AS type, count(*) AS records,
    if(city = 'Arvenport', count(*) FILTER (arrest), NULL) AS arrests,
    avg(nullif(victim_age, 9999)) AS avg_victim_age
FROM incidents WHERE listed GROUP BY city, area, trunc_to_mon, folded_type
