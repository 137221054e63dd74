SELECT id, time AS timestamp, city, street, type, description, arrest AS status, area, victim_age
FROM incidents WHERE city = 'Arvenport'
