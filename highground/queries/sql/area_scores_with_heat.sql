WITH warmed AS (
    SELECT *, coalesce(1 - (heat_days_per_year - min(heat_days_per_year) OVER ())
                       / nullif(max(heat_days_per_year) OVER () - min(heat_days_per_year) OVER (), 0),
                       0.5) AS coolness
    FROM ({{scored_postcodes}}) JOIN ({{postcode_heat_risk}}) USING (postcode)
), means AS (
    SELECT area_code, count(*) AS postcode_count,
           round_even(sum(coolness) * 100 / count(*), 0) / 100 AS heat_score,
           round_even(sum(round_even((before_heat + coolness * 0.15) * 100 * 10, 0)) * 10 / count(*), 0)
               / 100 AS climate_score,
           round_even(sum((climate_score * 100)::BIGINT) / count(*), 0) / 100 AS neutral_score
    FROM warmed
    WHERE area_code IS NOT NULL
    GROUP BY area_code
)
SELECT * EXCLUDE neutral_score, neutral_score
FROM ({{score_bands}})
