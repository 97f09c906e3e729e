-- The updated sales are put back into raw form, so that the same statement can score them.
WITH updated AS (
    SELECT * EXCLUDE year
             REPLACE (if(price = 0, '0.5', price::VARCHAR) AS price, postcode || ' ' AS postcode,
                      date_of_transfer::VARCHAR AS date_of_transfer),
           'A' AS ppd_category, 'A' AS record_status
    FROM ({{monthly_sales_upsert}})
    UNION ALL BY NAME
    FROM price_paid WHERE false
)
SELECT area_code, earlier.climate_score AS old_score, later.climate_score AS new_score,
       round(new_score - old_score, 2) AS score_change, earlier.score_band AS old_band,
       later.score_band AS new_band, old_band IS DISTINCT FROM new_band AS band_changed,
       earlier.postcode_count AS old_postcodes, later.postcode_count AS new_postcodes
FROM ({{area_scores}}) earlier
JOIN (WITH price_paid AS (FROM updated) FROM ({{area_scores}})) later USING (area_code)
