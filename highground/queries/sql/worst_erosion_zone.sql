SELECT *, count(*) OVER (PARTITION BY postcode) AS zone_count
FROM ({{postcode_erosion_zones}})
WHERE zone_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY erosion_metres DESC NULLS LAST, zone_id) = 1
