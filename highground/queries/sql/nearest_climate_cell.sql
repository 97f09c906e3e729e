WITH cells AS ({{climate_cell_centres}})
FROM ({{nearest_cells}})
