-- The edges of those rings of `shapes` that survive repair.
WITH linked AS (
    SELECT *, coalesce(lead(COLUMNS('^(x|y|lon|lat)$')) OVER ring,
                       first(COLUMNS('^(x|y|lon|lat)$')) OVER ring) AS "next_\1",
           first(COLUMNS('^(x|y|lon|lat)$')) OVER ring AS "first_\1"
    FROM ({{shape_vertices}})
    WINDOW ring AS (PARTITION BY id, polygon_no, ring_no ORDER BY vertex_no)
), rings AS (
    FROM linked
    WHERE (lon, lat) != (next_lon, next_lat)
    QUALIFY bool_or((lon - first_lon) * (next_lat - first_lat) != (lat - first_lat) * (next_lon - first_lon))
            OVER (PARTITION BY id, polygon_no, ring_no)
)
SELECT id, polygon_no, ring_no, vertices_in, x AS x1, y AS y1, next_x AS x2, next_y AS y2,
       ((x - first_x) * (next_y - first_y) - (next_x - first_x) * (y - first_y)) / 2 AS swept
FROM rings
QUALIFY min(ring_no) OVER (PARTITION BY id, polygon_no) = 1
