WITH shapes AS (
    FROM ({{flood_shapes}})
    WHERE id IN (SELECT feature_id FROM flood_features WHERE flood_zone = 'FZ3')
), points AS ({{postcode_flood_risk}}),
gaps AS (
    SELECT postcode, x2 - x1 AS dx, y2 - y1 AS dy,
           least(greatest(((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy), 0), 1) AS t,
           sqrt((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2) AS gap
    FROM points JOIN ({{repaired_edges}}) ON y BETWEEN least(y1, y2) - 250 AND greatest(y1, y2) + 250
)
SELECT postcode, if(flood_zone = 'FZ3', 0, min(gap) FILTER (gap <= 250)) AS distance_m
FROM points LEFT JOIN gaps USING (postcode)
GROUP BY postcode, flood_zone
