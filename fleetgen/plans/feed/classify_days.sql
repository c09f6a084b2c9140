SELECT
    request_date,
    attempt,
    status,
    if(accepted, n_registered, 0) AS n_kept,
    detail
FROM explained_days
