SELECT lad23cd AS area_code, lad23nm AS area_name, net.area_code IS NOT NULL AS matched,
       coalesce(net_migration, 0) AS net_migration, coalesce(net_migration_rate, 0) AS net_migration_rate
FROM area_boundaries LEFT JOIN ({{net_migration}}) net ON net.area_code = lad23cd
