WITH rates AS (
    SELECT postcode, area_code, net_migration, net_migration_rate
    FROM ({{assign_area}}) LEFT JOIN ({{area_migration_lookup}}) USING (area_code)
)
FROM ({{migration_trends}})
