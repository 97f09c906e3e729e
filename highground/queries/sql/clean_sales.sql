WITH records AS (FROM price_paid)
SELECT transaction_id, price, date_of_transfer, postcode, property_type, old_new, duration, paon,
       saon, street, locality, town_city, district, county, ppd_category, record_status, year, month
FROM ({{typed_records}})
WHERE valid AND record_status = 'A'
