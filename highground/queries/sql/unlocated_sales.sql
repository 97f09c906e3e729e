SELECT postcode,
       CASE WHEN NOT EXISTS (FROM ({{directory_entries}}) d WHERE d.postcode = s.postcode)
                THEN 'not_listed'
            WHEN match_count IS NULL THEN 'no_coordinates' ELSE 'no_area' END AS reason,
       count(*) AS sale_count, sum(price)::BIGINT AS total_price, max(date_of_transfer) AS last_sale
FROM ({{clean_sales}}) s LEFT JOIN ({{assign_area}}) USING (postcode)
WHERE area_code IS NULL
GROUP BY 1, 2
