WITH shapes AS ({{erosion_shapes}})
SELECT id AS zone_id, polygon_no, ring_no, vertex_no, x, y
FROM ({{shape_vertices}})
