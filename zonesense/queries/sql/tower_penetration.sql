WITH served AS (
    SELECT tower_id, sum(people) AS population, count(*) - count(people) AS skipped_pieces
    FROM (
        SELECT tower_id,
               CASE WHEN gnd_id <> 0 AND isfinite(intersection_area) AND intersection_area >= 0
                         AND isfinite(gnd_area) AND gnd_area > 0
                    THEN gen_total * intersection_area / gnd_area END AS people
        FROM intersection_areas LEFT JOIN gnd_areas USING (gnd_id) LEFT JOIN census_features USING (gnd_id)
    )
    GROUP BY tower_id
)
SELECT *, resident_count / nullif(population, 0) AS penetration
FROM (SELECT *, (SELECT count(*) FROM home_tower WHERE home_tower_id = tower_id) AS resident_count FROM served)
