-- Each located postcode with the nearest of `cells`.
SELECT postcode, nearest.cell_id, nearest.distance_m
FROM (
    SELECT postcode,
           (SELECT min({'distance_m': sqrt((x - p.x) ** 2 + (y - p.y) ** 2), 'cell_id': cell_id})
            FROM cells) AS nearest
    FROM ({{postcode_points}}) p
)
