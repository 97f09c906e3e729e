WITH cells AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
    FROM price_paid_updates
), fields AS (
    SELECT *, [if(c[1] = '"', replace(c[2:-2], '""', '"'), c) FOR c IN quoted] AS f
    FROM cells
    WHERE line_text != '' AND len(quoted) <= 16 AND array_to_string(quoted, ',') = line_text
), records AS (
    SELECT line_id, file_name, f[1] AS transaction_id, f[2] AS price, f[3] AS date_of_transfer,
           f[4] AS postcode, f[5] AS property_type, f[6] AS old_new, f[7] AS duration, f[8] AS paon,
           f[9] AS saon, f[10] AS street, f[11] AS locality, f[12] AS town_city, f[13] AS district,
           f[14] AS county, f[15] AS ppd_category, f[16] AS record_status
    FROM fields
)
SELECT line_id, file_name, * EXCLUDE (line_id, file_name)
FROM ({{records_with_nulls}})
