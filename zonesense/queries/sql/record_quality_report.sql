WITH numbered AS (
    SELECT *,
           cell_id IN (SELECT cellid FROM cell_map) AS mapped,
           row_number() OVER (
               PARTITION BY call_direction_key, anumber, other_number, cell_id, call_time, duration
               ORDER BY loaded_at) AS copy_no
    FROM voice_records
)
SELECT loaded_at::DATE AS load_date,
       count(*) AS records,
       count(*) FILTER (started_at IS NULL) AS malformed_time,
       count(*) FILTER ((call_time >= '20240205000000' AND call_time < '20240304000000') IS NOT TRUE) AS outside_period,
       count(*) FILTER (started_at < loaded_at - INTERVAL 48 HOURS) AS late,
       count(*) FILTER (mapped IS NOT TRUE) AS unknown_cell,
       count(*) FILTER (coalesce(call_direction_key, 0) NOT IN (1, 2)) AS unknown_direction,
       count(*) FILTER (CASE WHEN call_direction_key = 2 THEN anumber ELSE other_number END IS NULL) AS null_subscriber,
       count(*) FILTER (duration IS NULL OR duration < 0) AS bad_duration,
       count(*) FILTER (copy_no > 1) AS repeats
FROM numbered LEFT JOIN call_starts USING (call_time)
GROUP BY ALL
