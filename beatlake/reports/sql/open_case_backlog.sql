WITH cases AS (
    SELECT go_district AS area, date_trunc('month', i.time) AS opens,
        date_trunc('month', cleared.time) AS closes
    FROM incidents_c i
    LEFT JOIN short_dates cleared ON cleared.text = clearance_date AND cleared.time >= i.time
)
SELECT area, trunc_to_mon, count(*) FILTER (opens = trunc_to_mon) AS opened,
    count(*) FILTER (closes = trunc_to_mon) AS closed,
    count(*) FILTER (opens <= trunc_to_mon AND coalesce(closes > trunc_to_mon, true)) AS still_open
FROM cases JOIN listed_months ON city = 'Corvanth'
GROUP BY ALL
