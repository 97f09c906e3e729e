WITH shapes AS ({{area_shapes}}), points AS ({{postcode_points}})
SELECT postcode, min(id) AS area_code, arg_min(lad23nm, id) AS area_name, count(id) AS match_count
FROM points
LEFT JOIN ({{containing_shapes}}) USING (postcode)
LEFT JOIN area_boundaries ON lad23cd = id
GROUP BY postcode
