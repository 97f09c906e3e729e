WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY measure ORDER BY figure DESC, code))::INT AS overall_rank,
           count(*) OVER (PARTITION BY measure) AS total
    FROM (
        SELECT 'net_migration' AS measure, area_code AS code, round(net_migration, 6) AS figure, 10 AS k
        FROM ({{net_migration}})
        UNION ALL SELECT 'climate_score', area_code, climate_score, 15 FROM ({{area_scores}})
        UNION ALL SELECT 'price_growth_pct', postcode_district, price_growth_pct, 5
        FROM ({{district_price_growth}})
    )
    WHERE figure IS NOT NULL
)
SELECT measure, 'top' AS side, overall_rank, code, figure FROM ranked WHERE overall_rank <= k
UNION ALL
SELECT measure, 'bottom', overall_rank, code, figure
FROM ranked WHERE overall_rank > total - k AND measure != 'price_growth_pct'
