SELECT crm_cd, len(ages) AS victims,
    ages[(25 * victims + 99) // 100] AS p25, ages[(50 * victims + 99) // 100] AS p50,
    ages[(75 * victims + 99) // 100] AS p75, ages[(95 * victims + 99) // 100] AS p95
FROM (
    SELECT crm_cd, list(vict_age ORDER BY vict_age) AS ages
    FROM reports_b WHERE vict_age > 0 AND vict_age <> 9999 GROUP BY ALL
)
