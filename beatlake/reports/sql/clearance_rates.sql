WITH meanings AS (
    SELECT city, lower(trim(status, ' ')) AS folded, min(outcome) AS outcome
    FROM status_outcomes WHERE outcome IN ('arrest', 'closed_otherwise', 'open')
    GROUP BY ALL HAVING count(DISTINCT outcome) = 1
)
SELECT i.city, yr, count(*) AS records,
    count(*) FILTER (outcome = 'arrest') AS arrests,
    count(*) FILTER (outcome = 'closed_otherwise') AS closed_otherwise,
    count(*) FILTER (outcome = 'open') AS still_open,
    count(*) FILTER (outcome IS NULL) AS unknown_outcome,
    avg((outcome = 'arrest')::INT) AS arrest_rate,
    avg((outcome <> 'open')::INT) AS clearance_rate
FROM incidents i LEFT JOIN meanings m ON i.city = m.city AND lower(trim(status, ' ')) = folded
GROUP BY ALL
