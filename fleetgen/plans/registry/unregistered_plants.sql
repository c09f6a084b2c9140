SELECT
    plant_id,
    count(production_mwh) AS n_stored,
    coalesce(sum(production_mwh), 0)::DOUBLE AS stored_mwh,
    min(local_date) AS first_date,
    max(local_date) AS last_date,
    count(*) - count(production_mwh) AS n_delivered,
    plant_id IN (SELECT old_plant_id FROM plant_id_changes) AS is_retired
FROM (
    SELECT plant_id, local_date, production_mwh FROM readings
    UNION ALL
    SELECT plant_id, NULL, NULL FROM typed_feed WHERE plant_id IS NOT NULL
)
WHERE plant_id NOT IN (SELECT plant_id FROM plants)
GROUP BY plant_id
