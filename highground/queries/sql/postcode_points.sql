WITH positions AS (
    FROM ({{directory_entries}})
    WHERE lat BETWEEN 49 AND 61 AND lon BETWEEN -9 AND 3
      AND postcode IN (SELECT postcode FROM ({{clean_sales}}))
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY lat, lon) = 1
)
FROM ({{grid_positions}})
