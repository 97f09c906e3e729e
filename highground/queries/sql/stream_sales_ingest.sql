SELECT DISTINCT transaction_id, price, date_of_transfer, postcode, year, month
FROM ({{clean_sales}})
