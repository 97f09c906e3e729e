WITH shapes AS ({{erosion_shapes}})
SELECT zone_id, frontage, erosion_metres, erosion_risk, polygon_count, vertex_count
FROM ({{erosion_bands}}) JOIN ({{shape_measures}}) ON id = zone_id
