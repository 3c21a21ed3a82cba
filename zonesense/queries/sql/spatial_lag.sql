WITH complete AS (SELECT * FROM satellite_features WHERE isfinite(COLUMNS(* EXCLUDE (gnd_id)))),
offered AS (
    SELECT src AS gnd_id, complete.* EXCLUDE (gnd_id) FROM queen_neighbours JOIN complete ON complete.gnd_id = dst
)
SELECT gnd_id, count(births) AS neighbour_count, coalesce(avg(COLUMNS(* EXCLUDE (gnd_id))), 0) AS "lag_\0"
FROM (SELECT * FROM (SELECT gnd_id FROM complete) LEFT JOIN offered USING (gnd_id))
GROUP BY gnd_id
