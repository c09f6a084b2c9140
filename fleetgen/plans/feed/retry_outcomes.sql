SELECT status, next_status, count(*) AS n_attempts
FROM (
    SELECT status, lead(status) OVER (PARTITION BY request_date ORDER BY attempt) AS next_status
    FROM graded_attempts
)
GROUP BY ALL
