SELECT * FROM (SELECT DISTINCT subscriber_id FROM prepare_calls) LEFT JOIN stream_usage_features USING (subscriber_id)
