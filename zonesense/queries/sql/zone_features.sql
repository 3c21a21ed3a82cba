SELECT gnd_id,
       CASE WHEN count(*) = count(proportion * call_count)
            THEN sum(proportion * COLUMNS(* EXCLUDE (gnd_id, tower_id, home_tower_id, proportion))) END
FROM overlap_weights LEFT JOIN tower_features ON home_tower_id = tower_id
GROUP BY gnd_id
