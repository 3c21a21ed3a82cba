SELECT tower_id,
       call_time[1:10] AS call_hour,
       count(*) AS call_count,
       count(*) FILTER (call_direction = 'Incoming') AS incoming_count,
       count(*) FILTER (call_duration = 0) AS zero_duration_count,
       sum(call_duration)::BIGINT AS total_duration
FROM mapped_records JOIN call_starts USING (call_time)
WHERE tower_id IS NOT NULL AND loaded_at <= started_at + INTERVAL 48 HOURS
GROUP BY ALL
