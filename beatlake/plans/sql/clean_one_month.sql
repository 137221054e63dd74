SELECT id, time AS timestamp, city, street, type, description, status, area, victim_age
FROM incidents WHERE yr = 2017 AND mon = 2
