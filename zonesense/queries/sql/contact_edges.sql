SELECT *, total_duration / nullif(sum(total_duration) OVER (PARTITION BY subscriber_id), 0) AS duration_share
FROM (
    SELECT subscriber_id,
           other_id,
           count(*) AS call_count,
           count(*) FILTER (incoming) AS incoming_count,
           sum(call_duration)::BIGINT AS total_duration
    FROM identified_calls
    GROUP BY ALL
)
