-- The call times that are 14 digits and a real moment.
SELECT *
FROM (SELECT DISTINCT call_time, try_strptime(call_time, '%Y%m%d%H%M%S') AS started_at FROM voice_records)
WHERE strftime(started_at, '%Y%m%d%H%M%S') = call_time
