WITH shapes AS ({{flood_shapes}})
SELECT id AS feature_id, polygon_no, ring_no, vertices_in, count(*)::INT + 1 AS vertices_out,
       abs(sum(swept)) * if(ring_no = 1, 1, -1) AS signed_area
FROM ({{repaired_edges}})
GROUP BY id, polygon_no, ring_no, vertices_in
