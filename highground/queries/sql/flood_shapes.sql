SELECT feature_id AS id, epsg,
       CASE shape ->> 'type'
           WHEN 'Polygon' THEN [(shape -> 'coordinates')::DOUBLE[][][]]
           WHEN 'MultiPolygon' THEN (shape -> 'coordinates')::DOUBLE[][][][]
       END AS polygons
FROM (SELECT *, if(json_valid(geom_json), geom_json, NULL) AS shape FROM flood_features)
