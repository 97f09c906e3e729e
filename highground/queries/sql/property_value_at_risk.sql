WITH homes AS (
    FROM ({{sales_of_homes}})
    QUALIFY row_number() OVER (PARTITION BY postcode, paon, saon, street
                               ORDER BY date_of_transfer DESC, price DESC) = 1
)
SELECT area_code,
       ['neither', 'flood', 'erosion', 'both'][
           1 + (flood_zone IN ('FZ3', 'FZ2'))::INT + 2 * (erosion_risk NOT IN ('none', 'unknown'))::INT
       ] AS hazard,
       count(*) AS home_count, sum(price)::BIGINT AS total_value
FROM homes JOIN ({{postcode_hazards}}) USING (postcode) JOIN ({{assign_area}}) USING (postcode)
WHERE area_code IS NOT NULL
GROUP BY 1, 2
