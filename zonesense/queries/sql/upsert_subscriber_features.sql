SELECT *
FROM subscriber_features
JOIN (
    SELECT subscriber_id, min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM (
        SELECT *, 1 + (loaded_at >= DATE '2024-02-19')::INTEGER + (loaded_at >= DATE '2024-03-04')::INTEGER AS delivery
        FROM identified_calls
    )
    GROUP BY subscriber_id
) USING (subscriber_id)
