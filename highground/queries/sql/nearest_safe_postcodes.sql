WITH points AS ({{postcode_hazards}})
SELECT p.postcode, generate_subscripts(found, 1)::INT AS choice_no, unnest(found, recursive := true)
FROM (
    SELECT postcode,
           (SELECT list({'safe_postcode': postcode, 'distance_m': gap} ORDER BY gap, postcode)[:3]
            FROM (SELECT postcode, sqrt((x - p.x) ** 2 + (y - p.y) ** 2) AS gap
                  FROM points WHERE flood_zone = 'none' AND erosion_risk = 'none')) AS found
    FROM points p
    WHERE flood_zone = 'FZ3'
) p
