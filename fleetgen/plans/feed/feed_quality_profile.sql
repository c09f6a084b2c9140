SELECT
    request_date,
    attempt,
    count(*) AS n_rows,
    count(*) FILTER (plant_id IS NULL) AS n_bad_name,
    count(*) FILTER (plant_id IS NOT NULL AND NOT registered) AS n_unregistered,
    count(*) FILTER (local_date IS NULL) AS n_bad_date,
    count(*) FILTER (local_date <> request_date) AS n_other_date,
    count(*) FILTER (local_hour IS NULL) AS n_bad_hour,
    count(*) FILTER (value IS NULL) AS n_bad_total,
    count(*) FILTER (value < 0) AS n_negative
FROM typed_feed
GROUP BY request_date, attempt
