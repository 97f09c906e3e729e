SELECT measure, count(value) AS value_count, count(measured.measure) - count(value) AS null_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM unnest(['erosion_metres', 'net_migration_rate', 'price_growth_pct', 'price_growth_capped', 'climate_score'])
    AS measures(measure)
LEFT JOIN (
    SELECT 'erosion_metres' AS measure, erosion_metres AS value FROM ({{erosion_bands}})
    UNION ALL
    SELECT unnest(['net_migration_rate', 'price_growth_pct', 'price_growth_capped', 'climate_score']),
           unnest([net_migration_rate, price_growth_pct, price_growth_capped, climate_score])
    FROM ({{scored_postcodes}})
) AS measured USING (measure)
GROUP BY measure
