SELECT * FROM hour_gaps
