-- The rows of `rates` with the band of their net migration rate.
SELECT *, CASE WHEN net_migration_rate <= -5 THEN 'strong_decline'
               WHEN net_migration_rate <= -1 THEN 'mild_decline'
               WHEN net_migration_rate <= 1 THEN 'stable'
               WHEN net_migration_rate <= 5 THEN 'mild_growth'
               WHEN net_migration_rate > 5 THEN 'strong_growth' ELSE 'unknown' END AS migration_trend
FROM rates
