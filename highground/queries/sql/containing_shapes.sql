-- Each of `points` with each of `shapes` that has it strictly inside, by a ray going east.
SELECT DISTINCT postcode, id
FROM (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
    FROM points JOIN ({{repaired_edges}}) ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
)
GROUP BY postcode, id, polygon_no
HAVING count(*) FILTER ((y1 > y) != (y2 > y) AND (turn > 0) = (y2 > y1)) % 2 = 1
   AND NOT bool_or(turn = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
