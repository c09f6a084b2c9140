SELECT
    request_date, local_date, plant_id,
    count(*) AS n_rows,
    sum(production_mwh)::DOUBLE AS production_mwh
FROM new_rows
GROUP BY ALL
