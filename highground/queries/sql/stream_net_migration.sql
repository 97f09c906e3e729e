WITH rates AS (SELECT * EXCLUDE net_rank FROM ({{net_migration}}))
FROM ({{migration_trends}})
