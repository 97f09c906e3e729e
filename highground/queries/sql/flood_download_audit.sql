SELECT flood_zone, tile_no, count(DISTINCT start_index) AS requests,
       requests - count(DISTINCT start_index) FILTER (size IS NOT NULL) AS failed_requests,
       count(*) AS pages, count(*) - count(size) AS unreadable_pages,
       coalesce(sum(size) FILTER (attempt = 1), 0)::BIGINT AS features
FROM (
    SELECT flood_zone, tile_no, start_index, len(features) AS size,
           row_number() OVER (PARTITION BY flood_zone, tile_no, start_index ORDER BY size DESC) AS attempt
    FROM ({{parsed_pages}})
)
GROUP BY 1, 2
