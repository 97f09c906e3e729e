WITH readings AS (FROM climate_readings),
days AS (
    SELECT cell_id, cal_year, cal_month, cal_day, avg(celsius) AS mean
    FROM ({{celsius_readings}})
    WHERE celsius IS NOT NULL
    GROUP BY ALL
), heat AS (
    SELECT cell_id, cal_year // 10 * 10 AS decade, count(DISTINCT cal_year) AS year_count,
           count(*) FILTER (mean > 30 + 1e-9) AS hot_days, hot_days / year_count AS heat_days_per_year
    FROM days
    GROUP BY 1, 2
)
FROM ({{heat_bands}})
