SELECT
    (SELECT count(*) FROM new_rows) AS n_new_rows,
    count(DISTINCT plant_id) FILTER (registered) AS n_plants,
    count(DISTINCT period) AS n_months,
    coalesce(sum(mwh), 0) / 1000 AS total_gwh
FROM extended_months
