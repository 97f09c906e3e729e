SELECT coalesce(COLUMNS('_(zone|risk)$'), '(all)'), postcode_count, sale_count
FROM (
    SELECT flood_zone, erosion_risk, heat_risk, count(DISTINCT postcode) AS postcode_count,
           count(*) AS sale_count
    FROM ({{postcode_hazards}})
    JOIN ({{postcode_heat_risk}}) USING (postcode)
    JOIN ({{clean_sales}}) USING (postcode)
    GROUP BY CUBE (flood_zone, erosion_risk, heat_risk)
)
WHERE postcode_count > 0
