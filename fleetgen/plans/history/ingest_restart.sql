SELECT
    request_date,
    accepted,
    count(plant_id) AS n_rows,
    coalesce(sum(production_mwh), 0)::DOUBLE AS production_mwh
FROM graded_days
LEFT JOIN new_rows USING (request_date)
WHERE request_date IN (SELECT day FROM absent_days)
GROUP BY ALL
