-- The rows of `readings` with their value in Celsius.
SELECT *, value - if(bool_or(units LIKE '%K%') OVER file OR avg(value) OVER file > 200, 273.15e0, 0)
              AS celsius
FROM (SELECT *, if(isnan(tas), NULL, tas) AS value FROM readings)
WINDOW file AS (PARTITION BY source_file)
