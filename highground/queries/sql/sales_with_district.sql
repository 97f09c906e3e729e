SELECT *, nullif(regexp_extract(postcode, '^[A-Z]{1,2}[0-9]{1,2}'), '') AS postcode_district
FROM ({{clean_sales}})
