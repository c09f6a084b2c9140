SELECT * FROM stored_days
