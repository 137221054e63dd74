SELECT if(id IS NULL, 'not_null', 'unique') AS check_name, id, time AS time_stamp, city, street,
    lower(type) AS type, lower(description) AS description, status, area, victim_age
FROM incidents
WHERE listed AND city IN ('Bel Tarrow', 'Corvanth')
QUALIFY if(id IS NULL, city = 'Bel Tarrow', count(*) OVER (PARTITION BY city, id) > 1)
