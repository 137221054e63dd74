SELECT id, time AS timestamp, city, street, type, description, status, area, victim_age,
    location, latitude, longitude, domestic, weapon, victim_sex, victim_descent
FROM incidents
