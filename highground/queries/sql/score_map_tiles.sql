SELECT tile_size, floor(x / tile_size)::INT AS tile_x, floor(y / tile_size)::INT AS tile_y,
       count(*) AS postcode_count, count(*) FILTER (flood_zone IN ('FZ3', 'FZ2')) AS exposed_count,
       avg(climate_score) AS mean_score, min(climate_score) AS min_score, max(climate_score) AS max_score
FROM (SELECT *, unnest([1000, 4000, 16000, 64000]) AS tile_size FROM ({{scored_postcodes}}))
GROUP BY 1, 2, 3
