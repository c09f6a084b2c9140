SELECT
    day AS local_date,
    status AS logged_status,
    coalesce(day < (SELECT max(local_date) FROM readings), false) AS is_gap
FROM absent_days
LEFT JOIN fetch_log ON fetch_log.local_date = day
