SELECT *, 100 * (fz3_count + fz2_count) / nullif(postcode_count, 0) AS exposed_pct,
       (row_number() OVER (ORDER BY fz3_count + fz2_count DESC, area_code))::INT AS exposure_rank
FROM (
    SELECT lad23cd AS area_code, lad23nm AS area_name, count(postcode) AS postcode_count,
           count(*) FILTER (flood_zone = 'FZ3') AS fz3_count,
           count(*) FILTER (flood_zone = 'FZ2') AS fz2_count
    FROM area_boundaries
    LEFT JOIN ({{assign_area}}) placed ON placed.area_code = lad23cd
    LEFT JOIN ({{postcode_flood_risk}}) USING (postcode)
    GROUP BY lad23cd, lad23nm
)
