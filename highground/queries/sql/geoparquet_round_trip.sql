SELECT 'flood' AS layer, feature_id::VARCHAR AS feature_key, 27700 AS epsg,
       if(polygon_count = 1, 'Polygon', 'MultiPolygon') AS geometry_type, vertex_count,
       min_x, min_y, max_x, max_y
FROM ({{flood_layer}})
WHERE polygon_count > 0
UNION ALL
SELECT 'directory', pcds, 4326, 'Point', 1, lon, lat, lon, lat
FROM postcode_directory
WHERE isfinite(lat) AND isfinite(lon)
