WITH shapes AS ({{flood_shapes}}),
points AS (SELECT postcode, round(x) AS x, round(y) AS y FROM ({{postcode_points}}))
SELECT postcode, feature_id, flood_zone
FROM points
LEFT JOIN ({{containing_shapes}}) USING (postcode)
LEFT JOIN flood_features ON feature_id = id
