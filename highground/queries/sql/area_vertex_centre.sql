WITH shapes AS ({{area_shapes}})
SELECT id AS area_code, count(*)::INT AS vertex_count, avg(x) AS centre_x, avg(y) AS centre_y
FROM ({{shape_vertices}})
GROUP BY id
