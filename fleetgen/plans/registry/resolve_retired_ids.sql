SELECT
    old_plant_id,
    final_plant_id,
    n_changes,
    CASE
        WHEN final_plant_id IS NULL THEN 'loop'
        WHEN final_plant_id IN (SELECT plant_id FROM plants) THEN 'registered'
        ELSE 'unregistered'
    END AS outcome
FROM plant_id_changes
LEFT JOIN chain_ends USING (old_plant_id)
