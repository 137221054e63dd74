WITH coded AS (
    SELECT city, code, time, nullif(lower(trim(description, ' ')), '') AS wording
    FROM (
        SELECT 'Arvenport' AS city, iucr AS code, description, time FROM incidents_a
        UNION ALL SELECT 'Bel Tarrow', crm_cd::VARCHAR, crm_cd_desc, time FROM incidents_b
    )
    WHERE code IS NOT NULL
),
usual AS (
    SELECT city, code, wording AS description FROM coded WHERE wording IS NOT NULL
    GROUP BY city, code, wording
    QUALIFY row_number() OVER (PARTITION BY city, code ORDER BY count(*) DESC, wording) = 1
)
SELECT city, code, description, count(*) AS records,
    count(*) FILTER (wording <> description) AS worded_otherwise,
    min(time) AS first_time, max(time) AS last_time
FROM coded LEFT JOIN usual USING (city, code)
GROUP BY ALL
