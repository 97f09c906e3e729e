SELECT *, feature ->> 'id' AS feature_ref, feature ->> '$.properties.flood_source' AS flood_source,
       feature ->> '$.geometry.type' AS geometry_type,
       CASE geometry_type
           WHEN 'Polygon' THEN [(feature -> '$.geometry.coordinates')::DOUBLE[][][]]
           WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][][][]
       END AS polygons
FROM (
    SELECT page_id, flood_zone, tile_no, start_index,
           generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature
    FROM ({{parsed_pages}})
)
