SELECT fuel_type, first_date, count(*) AS n_rows, sum(production_mwh)::DOUBLE AS production_mwh
FROM (
    SELECT fuel_type, production_mwh, local_date - unnest(range(7))::INT AS first_date
    FROM owned_readings
    JOIN plants USING (plant_id)
)
GROUP BY ALL
