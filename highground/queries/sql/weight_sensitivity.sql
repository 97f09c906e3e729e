WITH weighted AS (
    SELECT area_code, before_heat + heat_score * 0.15 AS whole,
           unnest(['base', 'no_flood', 'no_erosion', 'no_migration', 'no_price']) AS scenario,
           unnest([0, 0.25, 0.2, 0.2, 0.2])::DOUBLE AS weight,
           unnest([0, flood_score, erosion_score, migration_score, price_score]) AS factor
    FROM ({{scored_postcodes}})
    WHERE area_code IS NOT NULL
), means AS (
    SELECT scenario, area_code, avg(100 * (whole - weight * factor) / (1 - weight)) AS mean_score
    FROM weighted
    GROUP BY ALL
)
SELECT *, max(area_rank) FILTER (scenario = 'base') OVER (PARTITION BY area_code) - area_rank AS rank_gain
FROM (
    SELECT *, (row_number() OVER (PARTITION BY scenario ORDER BY round(mean_score, 6) DESC, area_code))::INT
                  AS area_rank
    FROM means
)
