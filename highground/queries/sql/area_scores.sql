WITH means AS (
    SELECT lad23cd AS area_code, lad23nm AS area_name,
           round_even(sum((climate_score * 100)::BIGINT) / count(*), 0) / 100 AS climate_score,
           round_even(sum(COLUMNS('^(flood|erosion|migration|price)_score$')) * 100 / count(*), 0) / 100,
           nullif(count(postcode), 0) AS postcode_count
    FROM area_boundaries LEFT JOIN ({{scored_postcodes}}) scored ON scored.area_code = lad23cd
    GROUP BY lad23cd, lad23nm
)
FROM ({{score_bands}})
