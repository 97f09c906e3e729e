WITH shapes AS ({{erosion_shapes}}), points AS ({{postcode_points}})
SELECT postcode, zones.*
FROM points
LEFT JOIN ({{containing_shapes}}) USING (postcode)
LEFT JOIN ({{erosion_bands}}) zones ON zone_id = id
