WITH shapes AS ({{area_shapes}}), areas AS ({{area_scores}}),
segments AS (
    SELECT id, list_sort([[x, y], lag([x, y], 1, [x, y]) OVER ring]) AS ends
    FROM ({{shape_vertices}})
    WINDOW ring AS (PARTITION BY id, polygon_no, ring_no ORDER BY vertex_no)
), borders AS (
    SELECT DISTINCT a.id AS area_code, b.id AS neighbour
    FROM segments a JOIN segments b USING (ends)
    WHERE a.id != b.id AND ends[1] != ends[2]
)
SELECT a.area_code, a.climate_score, count(neighbour) AS neighbour_count,
       avg(n.climate_score) AS neighbour_mean,
       first(neighbour ORDER BY n.climate_score DESC, neighbour) FILTER (n.climate_score IS NOT NULL)
           AS best_neighbour,
       max(n.climate_score) AS best_score
FROM areas a LEFT JOIN borders USING (area_code) LEFT JOIN areas n ON n.area_code = neighbour
GROUP BY 1, 2
