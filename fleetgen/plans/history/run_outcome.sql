SELECT
    *,
    sum(if(status IN ('api_error', 'empty_response'), n_days, 0)) OVER () > 5 AS retry_advised
FROM (
    SELECT
        coalesce(status, 'not_attempted') AS status,
        count(*) AS n_days,
        sum(if(accepted, n_registered, 0))::BIGINT AS n_new_rows
    FROM absent_days
    LEFT JOIN graded_days ON request_date = day
    GROUP BY ALL
)
