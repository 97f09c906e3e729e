SELECT *, (sale_date - previous_date)::INT AS days_held, price / nullif(previous_price, 0) AS price_ratio
FROM (
    SELECT *, lag(sale_date) OVER home AS previous_date, lag(price) OVER home AS previous_price
    FROM (
        SELECT postcode, paon, saon, street, date_of_transfer::DATE AS sale_date, max(price) AS price
        FROM ({{sales_of_homes}})
        GROUP BY ALL
    )
    WINDOW home AS (PARTITION BY postcode, paon, saon, street ORDER BY sale_date)
)
WHERE previous_date IS NOT NULL
