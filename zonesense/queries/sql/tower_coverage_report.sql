WITH named (id) AS (
    SELECT cell_1k FROM cell_map
    UNION SELECT location_id FROM tower_locations
    UNION SELECT tower_id FROM intersection_areas
)
SELECT *, zone_count > 0 AND resident_count = 0 AS blanks_zones
FROM (
    SELECT id AS tower_id,
           (SELECT count(DISTINCT cellid) FROM cell_map WHERE cell_1k = id) AS cell_count,
           EXISTS (SELECT 1 FROM tower_positions WHERE tower_id = id AND latitude + longitude IS NOT NULL) AS located,
           (SELECT count(*) FROM prepare_calls WHERE tower_id = id) AS call_count,
           (SELECT count(*) FROM home_tower WHERE home_tower_id = id) AS resident_count,
           (SELECT count(DISTINCT gnd_id) FROM intersection_areas WHERE tower_id = id AND gnd_id <> 0) AS zone_count
    FROM named
    WHERE id IS NOT NULL
)
