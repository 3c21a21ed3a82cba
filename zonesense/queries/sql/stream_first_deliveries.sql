SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at FROM voice_records GROUP BY ALL
