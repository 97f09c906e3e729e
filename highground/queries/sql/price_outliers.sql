SELECT *, if(price > group_median, 'high', 'low') AS side
FROM (
    SELECT transaction_id, postcode, year, price, median(price) OVER peers AS group_median,
           count(*) OVER peers AS group_count
    FROM ({{sales_with_district}})
    WHERE postcode_district IS NOT NULL
    WINDOW peers AS (PARTITION BY postcode_district, year)
)
WHERE group_count >= 5 AND (price > 5 * group_median OR 5 * price < group_median)
