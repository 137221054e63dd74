SELECT * FROM monthly_mart
