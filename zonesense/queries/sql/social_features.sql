SELECT * FROM (SELECT DISTINCT subscriber_id FROM prepare_calls) LEFT JOIN stream_social_features USING (subscriber_id)
