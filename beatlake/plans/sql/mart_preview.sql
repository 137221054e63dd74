SELECT * FROM monthly_mart ORDER BY trunc_to_mon DESC, city LIMIT 100
