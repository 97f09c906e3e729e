WITH hot AS (
    SELECT *, cal_year * 360 + (cal_month - 1) * 30 + cal_day AS day
    FROM ({{ensemble_mean}})
    WHERE mean_celsius > 30 + 1e-9 AND cal_month BETWEEN 1 AND 12 AND cal_day BETWEEN 1 AND 30
), starts AS (
    FROM hot h WHERE NOT EXISTS (FROM hot WHERE cell_id = h.cell_id AND day = h.day - 1)
)
SELECT s.cell_id, s.cal_year AS start_year, s.cal_month AS start_month, s.cal_day AS start_day,
       count(*) AS day_count, max(hot.mean_celsius) AS peak_celsius
FROM hot ASOF JOIN starts s ON hot.cell_id = s.cell_id AND hot.day >= s.day
GROUP BY ALL
HAVING count(*) >= 3
