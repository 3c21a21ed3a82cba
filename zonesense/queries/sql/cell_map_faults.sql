WITH cells AS (
    SELECT cell_id, records,
           count(cellid) AS map_rows, count(cell_1k) AS with_tower, count(DISTINCT cell_1k) AS tower_count
    FROM (
        SELECT cell_id, count(*) AS records
        FROM voice_records
        WHERE call_time >= '20240205000000' AND call_time < '20240304000000'
        GROUP BY cell_id
    ) LEFT JOIN cell_map ON cellid = cell_id
    GROUP BY ALL
)
SELECT cell_id,
       CASE WHEN map_rows = 0 THEN 'unmapped'
            WHEN tower_count > 1 THEN 'several_towers'
            WHEN with_tower < map_rows THEN 'null_tower'
            WHEN map_rows > 1 THEN 'repeated' END AS fault,
       records,
       map_rows,
       tower_count,
       records * (map_rows - 1) AS call_change
FROM cells
WHERE fault IS NOT NULL
