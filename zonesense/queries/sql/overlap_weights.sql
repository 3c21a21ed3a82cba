SELECT gnd_id,
       tower_id,
       CASE WHEN isfinite(intersection_area) AND isfinite(gnd_area)
            THEN intersection_area / nullif(gnd_area, 0) END AS proportion
FROM intersection_areas LEFT JOIN gnd_areas USING (gnd_id)
WHERE gnd_id <> 0
