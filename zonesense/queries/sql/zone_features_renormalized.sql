WITH pieces AS (
    SELECT gnd_id, intersection_area AS area, profile.* EXCLUDE (home_tower_id)
    FROM intersection_areas JOIN tower_features profile ON home_tower_id = tower_id
    WHERE isfinite(intersection_area) AND intersection_area > 0
), means AS (
    SELECT gnd_id, sum(area) AS covered, sum(area * COLUMNS(* EXCLUDE (gnd_id, area))) / sum(area)
    FROM pieces
    GROUP BY gnd_id
)
SELECT gnd_id,
       CASE WHEN isfinite(gnd_area) AND gnd_area > 0 THEN coalesce(covered, 0) / gnd_area END AS cover,
       means.* EXCLUDE (gnd_id, covered)
FROM (SELECT DISTINCT gnd_id FROM intersection_areas WHERE gnd_id <> 0)
LEFT JOIN means USING (gnd_id)
LEFT JOIN gnd_areas USING (gnd_id)
