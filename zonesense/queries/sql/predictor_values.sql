-- One row per modelled zone and predictor, with its value before and after the logarithm.
WITH cells AS (
    SELECT gnd_id,
           origin,
           CASE WHEN isfinite(amount) THEN amount END AS raw,
           CASE WHEN origin IN ('radius_of_gyration', 'population_density', 'pregnancies', 'births') THEN 0
                WHEN regexp_matches(origin, '^(travel|population_count|elevation|urban_rural_fb|global|protected)')
                  OR regexp_matches(origin, '^distance_.*(trunk|primary|secondary|tertiary|waterways)$')
                  OR regexp_matches(origin, '^land_cover_(grassland|wetland|bareland|water)$')
                THEN 1 END AS shift
    FROM (SELECT * FROM zone_features JOIN satellite_features USING (gnd_id))
    UNPIVOT INCLUDE NULLS (amount FOR origin IN (COLUMNS(* EXCLUDE (gnd_id))))
)
SELECT gnd_id,
       CASE WHEN shift IS NULL THEN origin ELSE origin || '_log' END AS feature,
       raw,
       CASE WHEN shift IS NULL THEN raw WHEN raw + shift > 0 THEN ln(raw + shift) END AS model
FROM cells
