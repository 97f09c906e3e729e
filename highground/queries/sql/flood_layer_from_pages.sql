SELECT page_id, feature_no, flood_zone, tile_no, feature_ref, flood_source,
       count(*) OVER same AS copies, count(DISTINCT tile_no) OVER same AS tiles
FROM ({{page_features}})
WHERE geometry_type IN ('Polygon', 'MultiPolygon')
WINDOW same AS (PARTITION BY flood_zone, geometry_type, polygons)
QUALIFY row_number() OVER (same ORDER BY tile_no, start_index, page_id, feature_no) = 1
