-- Each requested day's status, by its highest attempt.
SELECT * FROM graded_attempts QUALIFY attempt = max(attempt) OVER (PARTITION BY request_date)
