SELECT postcode_district, make_date(year, month, 1) AS month_start, count(*) AS sale_count,
       sum(price)::BIGINT AS total_price, min(price) AS min_price, max(price) AS max_price
FROM ({{sales_with_district}})
WHERE postcode_district IS NOT NULL
GROUP BY 1, 2
