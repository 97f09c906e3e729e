SELECT postcode, flood_zone, feature_count
FROM ({{postcode_flood_features}})
