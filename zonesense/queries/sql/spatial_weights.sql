WITH training AS (SELECT gnd_id FROM stratified_split WHERE is_train),
scoped AS (
    SELECT 'all' AS scope, * FROM queen_neighbours
    UNION ALL
    SELECT 'train', * FROM queen_neighbours WHERE src IN (FROM training) AND dst IN (FROM training)
)
SELECT *, count(*) OVER own AS neighbour_count, 1 / count(*) OVER own AS weight
FROM scoped
WINDOW own AS (PARTITION BY scope, src)
