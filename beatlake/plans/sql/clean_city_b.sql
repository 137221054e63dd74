SELECT id::BIGINT AS id, time AS timestamp, city, street, type, description, status,
    area::INT AS area, victim_age
FROM incidents WHERE city = 'Bel Tarrow'
