SELECT rows_in, rows_out, rows_in - rows_out AS rows_dropped,
       100 * (rows_in - rows_out) / nullif(rows_in, 0) AS dropped_pct, first_date, last_date, postcodes, towns
FROM (
    SELECT count(*) AS rows_out, min(date_of_transfer)::DATE AS first_date,
           max(date_of_transfer)::DATE AS last_date, count(DISTINCT postcode) AS postcodes,
           count(DISTINCT town_city) AS towns, (SELECT count(*) FROM price_paid) AS rows_in
    FROM ({{clean_sales}})
)
