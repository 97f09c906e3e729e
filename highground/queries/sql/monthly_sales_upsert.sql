WITH deciding AS ({{deciding_records}})
SELECT transaction_id, price, date_of_transfer, postcode, property_type, town_city, year,
       NULL::VARCHAR AS updated_by
FROM ({{clean_sales}}) ANTI JOIN deciding USING (transaction_id)
UNION ALL
SELECT transaction_id, price, date_of_transfer, postcode, property_type, town_city, year, file_name
FROM deciding
WHERE active
