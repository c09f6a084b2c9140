SELECT *, n_retry_days > 5 AS retry_advised
FROM (
    SELECT
        status,
        count(*) AS n_days,
        (row_number() OVER (ORDER BY count(*) DESC, status))::INT AS row_no,
        (SELECT count(*) FROM fetch_log WHERE status IN ('api_error', 'empty_response'))
            AS n_retry_days
    FROM fetch_log
    GROUP BY status
)
