WITH blobs AS (SELECT lad23cd AS id, 27700 AS epsg, geom_wkb FROM area_boundaries)
FROM ({{wkb_shapes}})
