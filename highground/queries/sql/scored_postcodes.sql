-- The postcode scores with each postcode's position, labels and area.
WITH signals AS (
    SELECT postcode, x, y, area_code, flood_zone, erosion_risk, migration_trend,
           (CASE flood_zone WHEN 'FZ3' THEN 1 WHEN 'FZ2' THEN 0.5 ELSE 0 END)::DOUBLE AS flood_penalty,
           (CASE erosion_risk WHEN 'critical' THEN 1 WHEN 'high' THEN 0.75 WHEN 'medium' THEN 0.5
                              WHEN 'low' THEN 0.25 ELSE 0 END)::DOUBLE AS erosion_penalty,
           coalesce(net_migration_rate, 0) AS net_migration_rate,
           coalesce(price_growth_pct, 0) AS price_growth_pct
    FROM ({{postcode_hazards}})
    JOIN ({{postcode_migration}}) USING (postcode)
    JOIN ({{postcode_price_growth}}) USING (postcode)
), capped AS (
    SELECT *, least(greatest(price_growth_pct, quantile_cont(price_growth_pct, 0.05) OVER ()),
                    quantile_cont(price_growth_pct, 0.95) OVER ()) AS price_growth_capped
    FROM signals
), factors AS (
    SELECT *, 1 - flood_penalty AS flood_score, 1 - erosion_penalty AS erosion_score,
           coalesce((net_migration_rate - min(net_migration_rate) OVER ())
                    / nullif(max(net_migration_rate) OVER () - min(net_migration_rate) OVER (), 0), 0)
               AS migration_score,
           coalesce((price_growth_capped - min(price_growth_capped) OVER ())
                    / nullif(max(price_growth_capped) OVER () - min(price_growth_capped) OVER (), 0), 0)
               AS price_score,
           0.5e0 AS heat_score
    FROM capped
)
SELECT *, flood_score * 0.25 + erosion_score * 0.2 + migration_score * 0.2 + price_score * 0.2
              AS before_heat,
       round_even((before_heat + heat_score * 0.15) * 100 * 10, 0) / 10 AS climate_score
FROM factors
