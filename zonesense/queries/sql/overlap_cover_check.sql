WITH sums AS (
    SELECT gnd_id,
           count(tower_id) AS piece_count,
           count(DISTINCT tower_id) AS tower_count,
           sum(intersection_area) / max(gnd_area) AS part,
           CASE WHEN piece_count = 0 THEN 'no_pieces'
                WHEN (isfinite(max(gnd_area)) AND max(gnd_area) > 0) IS NOT TRUE THEN 'bad_zone_area'
                WHEN bool_or((isfinite(intersection_area) AND intersection_area >= 0) IS NOT TRUE) THEN 'bad_piece'
           END AS fault
    FROM intersection_areas FULL JOIN gnd_areas USING (gnd_id)
    WHERE gnd_id <> 0
    GROUP BY gnd_id
)
SELECT gnd_id,
       piece_count,
       tower_count,
       CASE WHEN fault IS NULL THEN part END AS cover,
       coalesce(fault, CASE WHEN part < 0.99 THEN 'under' WHEN part > 1.01 THEN 'over' ELSE 'ok' END) AS status
FROM sums
