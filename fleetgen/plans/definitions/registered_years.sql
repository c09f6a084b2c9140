-- Each registered plant's output per year in which it has a plant-month.
SELECT
    plant_id, plant_name, fuel_type, capacity_mw, year,
    count(*)::INT AS n_months,
    sum(mwh)::DECIMAL(24, 1) AS mwh,
    round_even(sum(mwh)::DECIMAL(24, 1) * 0.001, 1) AS gwh
FROM registered_months
GROUP BY ALL
