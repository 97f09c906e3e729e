SELECT zone_id, frontage, metres_2055 AS erosion_metres,
       CASE WHEN metres_2055 <= 0 THEN 'none' WHEN metres_2055 <= 0.5 THEN 'low'
            WHEN metres_2055 <= 2 THEN 'medium' WHEN metres_2055 <= 10 THEN 'high'
            WHEN metres_2055 > 10 THEN 'critical' ELSE 'unknown' END AS erosion_risk,
       metres_2105
FROM (
    SELECT *, try_cast(regexp_extract(COLUMNS('nfi(\d+)_95'),
               '^[\pZ\t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?)[\pZ\t-\r]*$', 1) AS DOUBLE)
               AS "metres_\1"
    FROM erosion_zones
)
