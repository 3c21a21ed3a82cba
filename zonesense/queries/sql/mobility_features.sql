WITH radii AS (
    SELECT subscriber_id,
           sqrt(avg(pow(2 * 6378.137 * asin(sqrt(
               pow(sin(radians(latitude - center_latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(center_latitude))
                 * pow(sin(radians(longitude - center_longitude) / 2), 2))), 2))) AS radius
    FROM identified_calls JOIN tower_positions USING (tower_id) JOIN centre_of_mass USING (subscriber_id)
    GROUP BY subscriber_id
), spread AS (
    SELECT subscriber_id,
           count(tower_id) AS unique_tower_count,
           sum(CASE WHEN duration_share > 0 THEN -duration_share * ln(duration_share) END) AS entropy
    FROM tower_duration_shares
    GROUP BY subscriber_id
)
SELECT subscriber_id,
       home_tower_id,
       CASE WHEN radius < 1e-6 THEN 0 ELSE radius END AS radius_of_gyration,
       unique_tower_count,
       CASE WHEN unique_tower_count >= 2 THEN entropy / ln(unique_tower_count) END AS spatial_entropy
FROM (SELECT DISTINCT subscriber_id FROM prepare_calls)
LEFT JOIN home_tower USING (subscriber_id)
LEFT JOIN radii USING (subscriber_id)
LEFT JOIN spread USING (subscriber_id)
