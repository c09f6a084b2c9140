SELECT
    plant_id,
    year(local_date)::INT AS year,
    count(*) AS n_hours,
    count(*) FILTER (mwh > 0) AS n_running,
    count(*) FILTER (mwh < 0) AS n_drawing,
    sum(greatest(mwh, 0))::DOUBLE AS generated_mwh,
    sum(greatest(-mwh, 0))::DOUBLE AS drawn_mwh,
    round_even(1000 * n_running / n_hours, 0) / 10 AS running_pct
FROM owned_hours
GROUP BY 1, 2
