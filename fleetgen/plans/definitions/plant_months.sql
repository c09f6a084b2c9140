-- Each id's owned output per calendar month, rounded half to even.
SELECT
    year(local_date)::INT AS year,
    month(local_date)::INT AS month,
    strftime(local_date, '%Y-%m') AS period,
    plant_id,
    count(*) AS n_rows,
    round_even(sum(production_mwh), 1)::DECIMAL(24, 1) AS mwh
FROM owned_readings
GROUP BY ALL
