SELECT id, time AS time_stamp, yr, mon, trunc_to_mon, street, area, lower(type) AS type,
    lower(description) AS description,
    CASE WHEN arrest THEN 'arrested' WHEN NOT arrest THEN 'no arrest' END AS arrest_status
FROM incidents WHERE listed AND city = 'Arvenport'
