WITH totals AS (
    SELECT outla, inla, round(coalesce(sum(if(isnan(moves), 0, moves)), 0), 6) AS total
    FROM migration_flows
    WHERE outla != inla
    GROUP BY 1, 2
)
SELECT t.outla, (row_number() OVER (PARTITION BY t.outla ORDER BY t.total DESC, t.inla))::INT AS choice_no,
       t.inla, t.total AS total_moves, coalesce(back.total, 0) AS return_moves,
       100 * t.total / sum(t.total) OVER (PARTITION BY t.outla) AS share_pct
FROM totals t LEFT JOIN totals back ON (back.outla, back.inla) = (t.inla, t.outla)
WHERE t.total > 0
QUALIFY choice_no <= 5
