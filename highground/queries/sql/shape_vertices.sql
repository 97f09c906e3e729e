-- Every vertex of `shapes`: as stored in lon and lat, and in national grid metres in x and y.
WITH parts AS (
    SELECT id, epsg, generate_subscripts(polygons, 1)::INT AS polygon_no, unnest(polygons) AS rings
    FROM shapes
    WHERE epsg IN (27700, 4326)
), rings AS (
    SELECT * EXCLUDE rings, generate_subscripts(rings, 1)::INT AS ring_no, unnest(rings) AS ring
    FROM parts
), positions AS (
    SELECT * EXCLUDE ring, len(ring)::INT AS vertices_in, generate_subscripts(ring, 1)::INT AS vertex_no,
           unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
    FROM rings
)
SELECT * REPLACE (if(epsg = 4326, x, lon) AS x, if(epsg = 4326, y, lat) AS y)
FROM ({{grid_positions}})
