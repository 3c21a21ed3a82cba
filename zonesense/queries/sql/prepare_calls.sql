SELECT * EXCLUDE (call_time, loaded_at) FROM mapped_records
