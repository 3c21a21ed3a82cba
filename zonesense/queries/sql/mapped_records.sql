-- The period's records with their tower, still carrying the raw time and the load stamp.
SELECT CASE WHEN call_direction_key = 2 THEN anumber ELSE other_number END AS subscriber_id,
       CASE WHEN call_direction_key = 1 THEN anumber ELSE other_number END AS other_id,
       cell_1k AS tower_id,
       CASE WHEN call_direction_key = 1 THEN 'Incoming' ELSE 'Outgoing' END AS call_direction,
       CASE WHEN regexp_full_match(call_time[9:12], '[0-9]+') THEN call_time[9:12]::INTEGER END AS call_time_hhmm,
       CASE WHEN regexp_full_match(call_time[1:8], '[0-9]+') THEN call_time[1:8]::INTEGER END AS call_date_yyyymmdd,
       duration AS call_duration,
       call_time,
       loaded_at
FROM voice_records JOIN cell_map ON cell_id = cellid
WHERE call_time >= '20240205000000' AND call_time < '20240304000000'
