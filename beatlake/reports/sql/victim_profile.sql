SELECT *, records / sum(records) OVER (PARTITION BY yr) AS share
FROM (
    SELECT yr, victim_sex, victim_descent,
        if(victim_age > 0 AND victim_age <> 9999, victim_age // 10 * 10, NULL) AS age_band,
        count(*) AS records, count(weapon) AS with_weapon
    FROM incidents WHERE city = 'Bel Tarrow' GROUP BY ALL
)
