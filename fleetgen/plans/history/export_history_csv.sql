SELECT
    plant_id,
    count(*) AS n_rows,
    count(*) - count(local_date) AS n_undated,
    count(*) - count(local_hour) AS n_no_hour,
    min(local_date) AS first_date,
    max(local_date) AS last_date,
    sum(production_mwh)::DOUBLE AS production_mwh
FROM readings
GROUP BY plant_id
