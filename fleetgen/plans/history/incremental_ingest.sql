SELECT local_date, plant_id, count(*) AS n_rows, sum(production_mwh)::DOUBLE AS production_mwh
FROM extended_history
WHERE local_date IS NOT NULL
GROUP BY ALL
