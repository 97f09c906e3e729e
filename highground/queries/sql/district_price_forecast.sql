WITH sales AS (SELECT *, max(year) OVER () AS latest FROM ({{sales_with_district}})),
medians AS (
    SELECT postcode_district, latest, year, ln(median(price)) AS level
    FROM sales
    WHERE year >= latest - 10 AND price > 0 AND postcode_district IS NOT NULL
    GROUP BY ALL
)
SELECT postcode_district, count(*) AS year_count, exp(regr_slope(level, year)) AS yearly_factor,
       latest + 1 AS forecast_year,
       exp(avg(level) + regr_slope(level, year) * (latest + 1 - avg(year))) AS forecast_price
FROM medians
GROUP BY postcode_district, latest
HAVING count(*) >= 3
