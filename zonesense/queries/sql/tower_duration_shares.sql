WITH pairs AS (
    SELECT subscriber_id, tower_id, count(*) AS call_count, sum(call_duration)::BIGINT AS total_duration
    FROM identified_calls
    GROUP BY ALL
)
SELECT pairs.*,
       total_duration / nullif(sum(total_duration) OVER (PARTITION BY subscriber_id), 0) AS duration_share,
       2 * 6378.137 * asin(sqrt(
           pow(sin(radians(here.latitude - home.latitude) / 2), 2)
           + cos(radians(here.latitude)) * cos(radians(home.latitude))
             * pow(sin(radians(here.longitude - home.longitude) / 2), 2))) AS km_from_home
FROM pairs
LEFT JOIN home_tower USING (subscriber_id)
LEFT JOIN tower_positions here ON here.tower_id = pairs.tower_id
LEFT JOIN tower_positions home ON home.tower_id = home_tower_id
