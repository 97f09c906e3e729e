-- The rows of `heat` with the band of their hot days per year.
SELECT *, CASE WHEN heat_days_per_year <= 1 THEN 'negligible' WHEN heat_days_per_year <= 5 THEN 'low'
               WHEN heat_days_per_year <= 15 THEN 'moderate' WHEN heat_days_per_year <= 30 THEN 'high'
               WHEN heat_days_per_year > 30 THEN 'extreme' ELSE 'unknown' END AS heat_risk
FROM heat
