WITH one AS (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS weight, 1 AS walks FROM queen_neighbours),
two AS (
    SELECT a.src, b.dst, sum(a.weight * b.weight) AS weight, count(*) AS walks
    FROM one a JOIN one b ON a.dst = b.src
    GROUP BY ALL
), powers AS (SELECT 1 AS steps, * FROM one UNION ALL SELECT 2, * FROM two),
closed AS (
    SELECT a.steps + b.steps AS k, a.weight * b.weight AS weight, a.walks * b.walks AS walks
    FROM powers a JOIN powers b ON a.dst = b.src AND b.dst = a.src AND a.steps <= b.steps
)
SELECT k, coalesce(sum(weight), 0) AS trace, coalesce(sum(walks), 0)::BIGINT AS closed_walks
FROM (VALUES (1), (2), (3), (4)) lengths (k) LEFT JOIN closed USING (k)
GROUP BY k
