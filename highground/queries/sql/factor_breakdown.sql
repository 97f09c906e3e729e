SELECT area_code, area_name, unnest([1, 2, 3, 4]) AS factor_no,
       unnest(['Flood safety', 'Erosion safety', 'Migration', 'Price trend']) AS factor,
       coalesce((unnest([flood_score, erosion_score, migration_score, price_score]) * 100)::INT, 50) AS pct
FROM ({{area_scores}})
