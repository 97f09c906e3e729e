WITH summers AS (
    SELECT cell_id, cal_year - 2050 AS year, avg(mean_celsius) AS summer
    FROM ({{ensemble_mean}})
    WHERE cal_month BETWEEN 6 AND 8 AND mean_celsius IS NOT NULL
    GROUP BY 1, 2
), lines AS (
    SELECT cell_id, regr_slope(summer, year) AS slope, regr_intercept(summer, year) AS level
    FROM summers
    GROUP BY cell_id
)
SELECT cell_id, count(*) AS year_count, 10 * slope AS warming_per_decade, level AS fitted_2050,
       sqrt(avg((summer - level - slope * year) ** 2)) AS rmse
FROM summers JOIN lines USING (cell_id)
GROUP BY cell_id, slope, level
HAVING count(*) >= 3
