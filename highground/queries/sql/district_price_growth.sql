SELECT *, round_even((recent_median - baseline_median) / baseline_median * 100 * 100, 0) / 100
              AS price_growth_pct
FROM (
    SELECT postcode_district,
           median(price) FILTER (year BETWEEN 2017 AND 2019) AS baseline_median,
           median(price) FILTER (year BETWEEN 2022 AND 2024) AS recent_median
    FROM ({{sales_with_district}})
    GROUP BY 1
)
WHERE postcode_district IS NOT NULL AND baseline_median != 0 AND recent_median IS NOT NULL
