SELECT *, call_time_hhmm >= 2100 OR call_time_hhmm < 500 AS at_night, call_direction = 'Incoming' AS incoming
FROM mapped_records
WHERE subscriber_id IS NOT NULL
