SELECT cell_id, cal_year, cal_month, cal_day, count(celsius) AS reading_count, avg(celsius) AS mean_celsius
FROM ({{scenario_readings}})
GROUP BY ALL
