WITH labelled AS (
    SELECT city, trunc_to_mon, (
        SELECT min(category) FROM offense_categories c
        WHERE c.city = i.city AND lower(trim(c.description, ' ')) = lower(trim(i.description, ' '))
            AND category IN (
                'theft', 'violence', 'damage', 'drugs', 'burglary', 'vehicle', 'fraud', 'disorder'
            )
    ) AS category
    FROM incidents i
)
SELECT city, trunc_to_mon,
    count(*) FILTER (category = 'theft') AS theft,
    count(*) FILTER (category = 'violence') AS violence,
    count(*) FILTER (category = 'damage') AS damage,
    count(*) FILTER (category = 'drugs') AS drugs,
    count(*) FILTER (category = 'burglary') AS burglary,
    count(*) FILTER (category = 'vehicle') AS vehicle,
    count(*) FILTER (category = 'fraud') AS fraud,
    count(*) FILTER (category = 'disorder') AS disorder,
    count(*) FILTER (category IS NULL) AS unmapped
FROM labelled GROUP BY ALL
