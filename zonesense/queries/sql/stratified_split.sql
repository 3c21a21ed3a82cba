SELECT *,
       5 * (row_number() OVER (PARTITION BY province ORDER BY md5('2022:' || gnd_id), gnd_id) - 1)
           < 4 * count(*) OVER (PARTITION BY province) AS is_train
FROM (
    SELECT gnd_id, left(gnd_id::VARCHAR, 1) AS province
    FROM satellite_features
    WHERE gnd_id <> 0 AND gnd_id IN (SELECT gnd_id FROM intersection_areas)
)
