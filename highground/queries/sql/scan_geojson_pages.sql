SELECT page_id, feature_no, flood_zone, tile_no, feature_ref, flood_source, geometry_type,
       coalesce(len(flatten(flatten(polygons))), 0)::INT AS vertex_count
FROM ({{page_features}})
