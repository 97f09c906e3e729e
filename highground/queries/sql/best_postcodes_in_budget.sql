SELECT area_code,
       (row_number() OVER (PARTITION BY area_code ORDER BY climate_score DESC, median_price, postcode))::INT
           AS choice_no,
       postcode, climate_score, median_price, sale_count
FROM (
    SELECT postcode, median(price) AS median_price, count(*) AS sale_count
    FROM ({{clean_sales}})
    WHERE year BETWEEN 2022 AND 2024
    GROUP BY postcode
)
JOIN ({{scored_postcodes}}) USING (postcode)
WHERE median_price <= 300000 AND area_code IS NOT NULL
QUALIFY choice_no <= 5
