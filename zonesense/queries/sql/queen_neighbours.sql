WITH corners AS (
    SELECT DISTINCT code_7, corner.x AS x, corner.y AS y
    FROM (SELECT code_7, unnest(flatten(flatten(geometry))) AS corner FROM zone_polygons)
    WHERE isfinite(corner.x) AND isfinite(corner.y)
), around AS (
    SELECT *, floor(y) + unnest([-1, 0, 1]) AS near_y
    FROM (SELECT *, floor(x) + unnest([-1, 0, 1]) AS near_x FROM corners)
)
SELECT DISTINCT a.code_7 AS src, b.code_7 AS dst
FROM around a JOIN corners b ON near_x = floor(b.x) AND near_y = floor(b.y)
WHERE a.code_7 <> b.code_7 AND sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 1.5e-8
