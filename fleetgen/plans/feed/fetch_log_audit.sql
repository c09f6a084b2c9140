SELECT
    local_date,
    status AS logged_status,
    n_rows,
    if(is_complete, 'recovered', 'unlogged') AS finding
FROM (
    SELECT local_date, n_rows, is_complete FROM stored_days
    UNION ALL
    SELECT day, 0, false FROM absent_days WHERE day < (SELECT max(local_date) FROM readings)
)
LEFT JOIN fetch_log USING (local_date)
WHERE (is_complete AND status IS NOT NULL) OR (NOT is_complete AND status IS NULL)
