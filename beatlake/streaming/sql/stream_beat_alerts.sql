SELECT beat, (time::DATE - days_in)::TIMESTAMP AS window_start, count(*) AS records, population,
    1000 * count(*) / population AS per_1000
FROM (SELECT beat, time, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_in FROM dated_a)
JOIN police_areas ON city = 'Arvenport' AND area = beat AND population > 0
GROUP BY beat, window_start, population
HAVING count(*) >= 3 AND 2000 * count(*) >= population
