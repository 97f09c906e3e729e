WITH flows AS (SELECT outla, inla, if(isnan(moves), 0, moves) AS moves FROM migration_flows)
SELECT *, inflow - outflow AS net_migration,
       round_even(net_migration / nullif(outflow + inflow, 0) * 100 * 100, 0) / 100 AS net_migration_rate,
       (row_number() OVER (ORDER BY round(inflow - outflow, 6) DESC, area_code))::INT AS net_rank
FROM (
    SELECT area_code, coalesce(sent, 0) AS outflow, coalesce(received, 0) AS inflow
    FROM (SELECT outla AS area_code, sum(moves) AS sent FROM flows GROUP BY 1)
    FULL JOIN (SELECT inla AS area_code, sum(moves) AS received FROM flows GROUP BY 1) USING (area_code)
    WHERE area_code IS NOT NULL
)
