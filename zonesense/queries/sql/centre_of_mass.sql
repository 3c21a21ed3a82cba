SELECT subscriber_id,
       avg(latitude) AS center_latitude,
       avg(longitude) AS center_longitude,
       count(*) AS call_count,
       count(latitude + longitude) AS located_calls
FROM identified_calls LEFT JOIN tower_positions USING (tower_id)
GROUP BY subscriber_id
