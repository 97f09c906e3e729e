WITH readings AS (
    FROM climate_readings
    WHERE cal_year::BIGINT * 1000000 + cal_month * 1000 + cal_day BETWEEN 2040001001 AND 2060011030
)
FROM ({{celsius_readings}})
