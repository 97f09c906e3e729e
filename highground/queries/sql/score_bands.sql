-- The rows of `means` with the band of their climate score.
SELECT *, CASE WHEN climate_score >= 75 THEN 'A — Very Attractive'
               WHEN climate_score >= 60 THEN 'B — Attractive'
               WHEN climate_score >= 45 THEN 'C — Average'
               WHEN climate_score >= 30 THEN 'D — At Risk'
               WHEN climate_score < 30 THEN 'E — High Risk' END AS score_band
FROM means
