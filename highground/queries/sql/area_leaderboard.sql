WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY climate_score DESC, area_code) AS position,
           count(*) OVER () AS total
    FROM ({{area_scores}})
    WHERE climate_score IS NOT NULL
)
SELECT side, printf('%02d', number) AS place, area_code, area_name, climate_score, score_band
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([position, total + 1 - position]) AS number
      FROM ranked)
WHERE number <= 10
