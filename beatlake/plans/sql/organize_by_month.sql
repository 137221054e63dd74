SELECT year(time)::INT AS yr, strftime(time, '%m') AS zmonth, time AS timestamp, * EXCLUDE (time)
FROM dated_a
