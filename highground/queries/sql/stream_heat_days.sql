SELECT cell_id, cal_year, count(*) AS day_count, count(*) FILTER (mean_celsius > 30 + 1e-9) AS hot_days
FROM ({{ensemble_mean}})
WHERE mean_celsius IS NOT NULL
GROUP BY ALL
