SELECT home_tower_id, avg(COLUMNS(* EXCLUDE (subscriber_id, home_tower_id)))
FROM subscriber_features
WHERE home_tower_id IS NOT NULL
GROUP BY home_tower_id
