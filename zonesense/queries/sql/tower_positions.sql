WITH parsed AS (
    SELECT location_id AS tower_id,
           CASE WHEN regexp_full_match(COLUMNS('itude$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(COLUMNS('itude$') AS DOUBLE) END
    FROM tower_locations
)
SELECT tower_id, CASE WHEN isfinite(COLUMNS('itude$')) THEN COLUMNS('itude$') END FROM parsed
