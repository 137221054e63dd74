WITH corners AS (
    SELECT time, weapon_desc, list_sort([
        upper(trim(regexp_replace(name, '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' '))
        FOR name IN [address, cross_street]
    ]) AS names
    FROM incidents_b
)
SELECT names[1] AS street_1, names[2] AS street_2, count(*) AS records,
    count(weapon_desc) AS with_weapon, min(time) AS first_time, max(time) AS last_time
FROM corners WHERE names[1] <> '' AND names[1] <> names[2] GROUP BY ALL
