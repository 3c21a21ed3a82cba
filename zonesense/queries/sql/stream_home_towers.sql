SELECT subscriber_id,
       max(tower_id) FILTER (tower_rank = 1) AS home_tower_id,
       max(tower_days) FILTER (tower_rank = 1) AS tower_days,
       max(tower_days) FILTER (tower_rank = 2) AS runner_up_days
FROM night_tower_ranking
GROUP BY subscriber_id
