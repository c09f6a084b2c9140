SELECT
    count(*) AS n_readings,
    min(local_date) AS first_date,
    max(local_date) AS last_date,
    strftime(first_date, '%b %Y') || ' - ' || strftime(last_date, '%b %Y') AS coverage
FROM readings
