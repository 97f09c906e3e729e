SELECT cell_id, sum(day_count)::BIGINT AS day_count, sum(hot_days)::BIGINT AS hot_days,
       sum(hot_days) / 20 AS heat_days_per_year
FROM ({{stream_heat_days}})
GROUP BY cell_id
