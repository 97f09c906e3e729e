WITH areas AS ({{area_scores}})
SELECT coalesce(origin.score_band[1], 'unscored') AS from_band,
       coalesce(destination.score_band[1], 'unscored') AS to_band,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 30 THEN '30-64' WHEN age >= 18 THEN '18-29'
            WHEN age >= 0 THEN '0-17' ELSE 'unknown' END AS age_group,
       count(*) AS flow_count, coalesce(sum(if(isnan(moves), 0, moves)), 0) AS total_moves
FROM migration_flows
LEFT JOIN areas origin ON origin.area_code = outla
LEFT JOIN areas destination ON destination.area_code = inla
WHERE outla != inla
GROUP BY 1, 2, 3
