SELECT transaction_id, record_status, published_at, record_count, active,
       if(active, price, NULL) AS price, if(active, date_of_transfer, NULL) AS date_of_transfer,
       if(active, postcode, NULL) AS postcode
FROM ({{deciding_records}})
