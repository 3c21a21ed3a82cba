SELECT subscriber_id,
       count(*) AS call_count,
       avg(call_duration) AS avg_call_duration,
       nullif(count(*) FILTER (at_night), 0) AS nighttime_call_count,
       avg(call_duration) FILTER (at_night) AS avg_nighttime_call_duration,
       nullif(count(*) FILTER (incoming), 0) AS incoming_call_count,
       avg(call_duration) FILTER (incoming) AS avg_incoming_call_duration
FROM identified_calls
GROUP BY subscriber_id
