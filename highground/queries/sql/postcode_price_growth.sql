WITH growth AS ({{district_price_growth}})
SELECT postcode, postcode_district,
       coalesce(growth.price_growth_pct, (SELECT median(price_growth_pct) FROM growth))
           AS price_growth_pct,
       growth.price_growth_pct IS NULL AS imputed
FROM (SELECT DISTINCT postcode, postcode_district FROM ({{sales_with_district}}))
LEFT JOIN growth USING (postcode_district)
