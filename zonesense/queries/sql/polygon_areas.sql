WITH measured AS (
    SELECT code_7, polygon_no, ring_no,
           abs(sum(x0 * y1 - x1 * y0)) / 2 AS area, sum(sqrt(pow(x1 - x0, 2) + pow(y1 - y0, 2))) AS metres
    FROM ring_edges
    GROUP BY ALL
), totals AS (
    SELECT code_7, sum(CASE WHEN ring_no = 1 THEN area ELSE -area END) AS zone_area, sum(metres) AS perimeter
    FROM measured
    GROUP BY code_7
)
SELECT code_7 AS gnd_id,
       zone_area,
       perimeter,
       CASE WHEN perimeter IS NOT NULL THEN len(geometry)::INTEGER END AS polygon_count,
       CASE WHEN perimeter IS NOT NULL
            THEN list_sum([greatest(len(part) - 1, 0) FOR part IN geometry])::INTEGER END AS hole_count
FROM zone_polygons LEFT JOIN totals USING (code_7)
