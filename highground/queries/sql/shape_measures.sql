-- Counts and bounds of every one of `shapes` after repair.
SELECT id, count(DISTINCT polygon_no)::INT AS polygon_count,
       count(DISTINCT polygon_no || '.' || ring_no)::INT AS ring_count,
       (count(x1) + ring_count)::INT AS vertex_count,
       min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
FROM shapes LEFT JOIN ({{repaired_edges}}) USING (id)
GROUP BY id
