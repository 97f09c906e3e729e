WITH records AS (FROM price_paid)
SELECT source_file,
       CASE WHEN valid THEN if(record_status = 'A', 'kept', 'not_an_addition')
            WHEN postcode IS NULL THEN 'no_postcode'
            WHEN amount IS NULL OR isinf(amount) THEN 'unreadable_price'
            WHEN amount <= 0 OR amount >= 1e15 THEN 'price_out_of_range'
            WHEN date_of_transfer IS NULL THEN 'unreadable_date'
            ELSE 'not_standard' END AS outcome,
       count(*) AS row_count
FROM ({{typed_records}})
GROUP BY 1, 2
