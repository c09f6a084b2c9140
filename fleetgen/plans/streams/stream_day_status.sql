SELECT request_date, attempt, status, n_attempts
FROM graded_days
JOIN (
    SELECT request_date, count(DISTINCT attempt) AS n_attempts FROM fetch_attempts GROUP BY ALL
) USING (request_date)
