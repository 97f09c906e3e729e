WITH shapes AS ({{flood_shapes}}), points AS ({{postcode_points}})
SELECT postcode,
       CASE WHEN bool_or(flood_zone = 'FZ3') THEN 'FZ3' WHEN bool_or(flood_zone = 'FZ2') THEN 'FZ2'
            ELSE coalesce(min(flood_zone), 'none') END AS flood_zone,
       x, y, count(flood_zone) AS feature_count
FROM points
LEFT JOIN ({{containing_shapes}}) USING (postcode)
LEFT JOIN flood_features ON feature_id = id
GROUP BY postcode, x, y
