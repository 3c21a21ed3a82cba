SELECT subscriber_id, home_tower_id, coalesce(COLUMNS(* EXCLUDE (subscriber_id, home_tower_id)), 0)
FROM (
    SELECT * FROM usage_features JOIN mobility_features USING (subscriber_id) JOIN social_features USING (subscriber_id)
)
