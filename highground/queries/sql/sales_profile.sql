WITH sales AS ({{sales_with_district}})
SELECT 'price' AS section,
       unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS item,
       unnest([count(price), avg(price), stddev_samp(price), min(price), quantile_cont(price, 0.25),
               quantile_cont(price, 0.5), quantile_cont(price, 0.75), max(price)]) AS figure
FROM sales
UNION ALL
SELECT 'property_type', property_type, count(*) FROM sales WHERE property_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'median_by_year', year::VARCHAR, median(price) FROM sales GROUP BY 2
UNION ALL
SELECT 'recent_sales', year::VARCHAR, count(*)
FROM sales WHERE year >= (SELECT max(year) - 10 FROM sales) GROUP BY 2
UNION ALL
(SELECT 'top_towns', town_city, count(transaction_id)
 FROM sales WHERE town_city IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 20)
UNION ALL
SELECT 'coverage', unnest(['postcodes', 'missing_postcodes', 'districts']),
       unnest([count(DISTINCT postcode), count(*) - count(postcode), count(DISTINCT postcode_district)])
FROM sales
