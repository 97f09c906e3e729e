SELECT area_code, year, count(*) FILTER (flood_zone != 'none') AS exposed_count,
       count(*) FILTER (flood_zone = 'none') AS dry_count,
       median(price) FILTER (flood_zone != 'none') AS exposed_median,
       median(price) FILTER (flood_zone = 'none') AS dry_median,
       exposed_median / nullif(dry_median, 0) AS price_ratio
FROM ({{clean_sales}})
JOIN ({{postcode_flood_risk}}) USING (postcode)
JOIN ({{assign_area}}) USING (postcode)
WHERE area_code IS NOT NULL AND flood_zone IN ('FZ3', 'FZ2', 'none')
GROUP BY area_code, year
