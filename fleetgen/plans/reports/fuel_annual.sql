SELECT
    year,
    fuel_type,
    round_even(sum(mwh) * 0.001, 1)::DOUBLE AS gwh,
    count(DISTINCT plant_id) AS n_plants
FROM registered_months
GROUP BY ALL
