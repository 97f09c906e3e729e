WITH shapes AS ({{flood_shapes}})
SELECT feature_id, flood_zone, flood_source, m.* EXCLUDE id
FROM flood_features JOIN ({{shape_measures}}) m ON id = feature_id
