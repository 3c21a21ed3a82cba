-- Every edge of every usable zone, the closing one included, relative to the first vertex of its ring.
WITH polygons AS (
    SELECT code_7, unnest(geometry) AS part, generate_subscripts(geometry, 1)::INTEGER AS polygon_no FROM zone_polygons
), outlines AS (
    SELECT code_7, polygon_no, unnest(coalesce(part, [NULL])) AS ring, generate_subscripts(part, 1)::INTEGER AS ring_no
    FROM polygons
), corners AS (
    SELECT code_7, polygon_no, ring_no, len(ring) AS size, ring[1] AS origin, generate_subscripts(ring, 1) AS edge_no,
           unnest(coalesce(ring, [NULL])) AS tail, unnest(ring[2:] || ring[:1]) AS head
    FROM outlines
)
SELECT code_7, polygon_no, ring_no, edge_no, size, origin, tail, head,
       tail.x - origin.x AS x0, tail.y - origin.y AS y0, head.x - origin.x AS x1, head.y - origin.y AS y1
FROM corners
QUALIFY bool_and((isfinite(tail.x) AND isfinite(tail.y)) IS TRUE) OVER (PARTITION BY code_7)
