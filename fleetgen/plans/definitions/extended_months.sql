-- The plant-months after an ingest.
SELECT
    strftime(local_date, '%Y-%m') AS period,
    plant_id,
    plant_name IS NOT NULL AS registered,
    round_even(sum(production_mwh), 1) AS mwh,
    bool_or(is_new) AS has_new_rows,
    bool_and(is_new) AS has_only_new_rows
FROM extended_history
LEFT JOIN plants USING (plant_id)
WHERE local_date IS NOT NULL AND (owned_to IS NULL OR local_date <= owned_to)
GROUP BY ALL
