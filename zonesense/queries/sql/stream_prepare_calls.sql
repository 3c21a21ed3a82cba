SELECT * FROM prepare_calls
