WITH blobs AS (SELECT zone_id AS id, epsg, geom_wkb FROM erosion_zones)
FROM ({{wkb_shapes}})
