SELECT id, time AS time_stamp, city, street, lower(type) AS type, lower(description) AS description,
    status, area, victim_age
FROM incidents WHERE listed
