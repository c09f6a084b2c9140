SELECT
    (SELECT count(DISTINCT plant_id) FROM registered_months) AS n_plants,
    count(DISTINCT period) AS n_months,
    coalesce(sum(mwh), 0) / 1000 AS total_gwh
FROM plant_months
