WITH cells AS (FROM ({{climate_cell_centres}}) JOIN ({{cell_heat_days}}) USING (cell_id))
SELECT cell_id, heat_days_per_year, count(*) AS postcode_count, avg(distance_m) AS mean_distance_m,
       max(distance_m) AS max_distance_m
FROM ({{nearest_cells}}) JOIN cells USING (cell_id)
GROUP BY ALL
