WITH names AS (
    SELECT grid_name, min(axis_name) FILTER (axis_name ILIKE '%lon%') AS x_name,
           min(axis_name) FILTER (axis_name ILIKE '%lat%') AS y_name
    FROM climate_axes
    GROUP BY grid_name
), angles AS (
    SELECT cell_id, x_name ILIKE '%grid%' AS rotated, if(rotated, radians(52.5), 0) AS tilt,
           radians(x.axis_degrees) AS a, radians(y.axis_degrees) AS b
    FROM climate_cells c
    JOIN names USING (grid_name)
    JOIN climate_axes x ON (x.grid_name, x.axis_name, x.axis_index) = (c.grid_name, x_name, x_index)
    JOIN climate_axes y ON (y.grid_name, y.axis_name, y.axis_index) = (c.grid_name, y_name, y_index)
), positions AS (
    SELECT cell_id, rotated,
           degrees(atan2(cos(b) * sin(a), cos(tilt) * cos(b) * cos(a) - sin(tilt) * sin(b)))
               - if(rotated, 2.5, 0) AS lon,
           degrees(asin(sin(tilt) * cos(b) * cos(a) + cos(tilt) * sin(b))) AS lat
    FROM angles
)
FROM ({{grid_positions}})
