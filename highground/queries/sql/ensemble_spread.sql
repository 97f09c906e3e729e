WITH days AS (
    SELECT cell_id, ensemble_member, cal_year, cal_month, cal_day, avg(celsius) AS mean
    FROM ({{scenario_readings}})
    WHERE celsius IS NOT NULL
    GROUP BY ALL
), members AS (
    SELECT cell_id, ensemble_member, count(*) FILTER (mean > 30 + 1e-9) / 20 AS hot
    FROM days
    GROUP BY ALL
)
SELECT cell_id, count(*) AS member_count, min(hot) AS min_days, median(hot) AS median_days,
       max(hot) AS max_days
FROM members
GROUP BY cell_id
