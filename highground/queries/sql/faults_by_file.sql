-- The quality counters of `records`.
SELECT source_file, count(*) AS rows_in,
       count(*) - count(price) AS null_price,
       count(*) - count(postcode) AS null_postcode,
       count(*) - count(date_of_transfer) AS null_date,
       count(*) FILTER (regexp_full_match(
           price, '[\pZ\t-\r\x85]*[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)?[\pZ\t-\r\x85]*')) AS zero_price,
       count(*) - count(*) FILTER (property_type IN ('D', 'S', 'T', 'F', 'O')) AS bad_property_type
FROM ({{records_with_nulls}})
GROUP BY source_file
