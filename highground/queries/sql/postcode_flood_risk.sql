SELECT postcode, flood_zone, x, y
FROM ({{postcode_flood_features}})
