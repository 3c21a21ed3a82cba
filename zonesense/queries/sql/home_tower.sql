SELECT subscriber_id, tower_id AS home_tower_id FROM night_tower_ranking WHERE tower_rank = 1 AND tower_id IS NOT NULL
