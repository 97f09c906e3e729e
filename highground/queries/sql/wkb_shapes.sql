-- The polygons of `blobs` as nested lists, by way of their well-known text.
SELECT id, epsg,
       CASE WHEN wkt LIKE 'POLYGON (%' THEN [nested::JSON::DOUBLE[][][]]
            WHEN wkt LIKE 'MULTIPOLYGON (%' THEN nested::JSON::DOUBLE[][][][] END AS polygons
FROM (
    SELECT *, st_astext(st_geomfromwkb(geom_wkb)) AS wkt,
           translate(regexp_replace(regexp_extract(wkt, '\(.*'), '([^ (),]+) ([^ (),]+)', '[\1,\2]', 'g'),
                     '()', '[]') AS nested
    FROM blobs
)
