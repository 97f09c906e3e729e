WITH scored AS ({{scored_postcodes}}), labels AS (
    SELECT 'flood' AS layer, flood_zone AS label FROM scored
    UNION ALL SELECT 'erosion', erosion_risk FROM scored
    UNION ALL SELECT 'migration', migration_trend FROM scored
    UNION ALL SELECT 'heat', heat_risk FROM ({{postcode_heat_risk}})
    UNION ALL SELECT 'area_band', score_band FROM ({{area_scores}})
)
SELECT layer, label, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY layer) AS share_pct,
       (row_number() OVER (PARTITION BY layer ORDER BY count(*) DESC, label))::INT AS label_rank
FROM labels
WHERE label IS NOT NULL
GROUP BY layer, label
