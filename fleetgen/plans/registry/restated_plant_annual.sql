SELECT
    p.plant_id,
    year(local_date)::INT AS year,
    count(DISTINCT r.plant_id)::INT AS n_ids,
    sum(r.production_mwh)::DOUBLE AS production_mwh,
    sum(if(r.plant_id = p.plant_id, 0, r.production_mwh))::DOUBLE AS recovered_mwh
FROM readings r
LEFT JOIN plant_id_changes c ON c.old_plant_id = r.plant_id
LEFT JOIN chain_ends e ON e.old_plant_id = r.plant_id
JOIN plants p ON p.plant_id = if(c.old_plant_id IS NULL, r.plant_id, e.final_plant_id)
WHERE local_date IS NOT NULL AND (owned_to IS NULL OR local_date <= owned_to)
GROUP BY ALL
