SELECT postcode, flood_penalty, erosion_penalty, net_migration_rate, price_growth_pct, flood_score,
       erosion_score, migration_score, price_growth_capped, price_score, heat_score, climate_score
FROM ({{scored_postcodes}})
