WITH numbered AS (
    SELECT code_7, polygon_no, generate_subscripts(part, 1)::INTEGER AS ring_no
    FROM (SELECT *, unnest(geometry) AS part, generate_subscripts(geometry, 1)::INT AS polygon_no FROM zone_polygons)
), described AS (
    SELECT code_7, polygon_no, ring_no,
           count(DISTINCT tail) < 3 AS degenerate,
           bool_or(edge_no = size AND tail <> head) AS is_open,
           bool_or(edge_no < size AND tail = head) AS doubled,
           sum(x0 * y1 - x1 * y0) * CASE WHEN ring_no = 1 THEN 1 ELSE -1 END > 0 AS reversed
    FROM ring_edges
    GROUP BY code_7, polygon_no, ring_no
)
SELECT code_7, 0 AS polygon_no, 0 AS ring_no, 'unusable' AS fault FROM zone_polygons ANTI JOIN described USING (code_7)
UNION ALL
SELECT code_7, polygon_no, ring_no, 'degenerate'
FROM numbered SEMI JOIN described USING (code_7) LEFT JOIN described ring USING (code_7, polygon_no, ring_no)
WHERE degenerate IS NOT FALSE
UNION ALL SELECT code_7, polygon_no, ring_no, 'open' FROM described WHERE is_open AND NOT degenerate
UNION ALL SELECT code_7, polygon_no, ring_no, 'doubled_vertex' FROM described WHERE doubled AND NOT degenerate
UNION ALL SELECT code_7, polygon_no, ring_no, 'reversed' FROM described WHERE reversed AND NOT degenerate
UNION ALL
SELECT DISTINCT code_7, polygon_no, ring_no, 'self_crossing'
FROM ring_edges a JOIN ring_edges b USING (code_7, polygon_no, ring_no)
WHERE a.edge_no < b.edge_no
  AND ((a.x1 - a.x0) * (b.y0 - a.y0) - (a.y1 - a.y0) * (b.x0 - a.x0))
    * ((a.x1 - a.x0) * (b.y1 - a.y0) - (a.y1 - a.y0) * (b.x1 - a.x0)) < 0
  AND ((b.x1 - b.x0) * (a.y0 - b.y0) - (b.y1 - b.y0) * (a.x0 - b.x0))
    * ((b.x1 - b.x0) * (a.y1 - b.y0) - (b.y1 - b.y0) * (a.x1 - b.x0)) < 0
