WITH cells AS (FROM ({{climate_cell_centres}}) JOIN ({{cell_heat_days}}) USING (cell_id)),
heat AS (
    SELECT postcode, cell_id, heat_days_per_year FROM ({{nearest_cells}}) LEFT JOIN cells USING (cell_id)
)
FROM ({{heat_bands}})
