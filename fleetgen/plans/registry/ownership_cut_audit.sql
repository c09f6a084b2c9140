SELECT
    plant_id,
    owned_to,
    count(*) FILTER (local_date <= owned_to) AS n_kept,
    sum(if(local_date <= owned_to, production_mwh, 0))::DOUBLE AS kept_mwh,
    count(*) FILTER (local_date > owned_to) AS n_cut,
    sum(if(local_date > owned_to, production_mwh, 0))::DOUBLE AS cut_mwh,
    max(local_date) FILTER (local_date > owned_to) AS last_cut_date
FROM plants
LEFT JOIN readings USING (plant_id)
WHERE owned_to IS NOT NULL
GROUP BY plant_id, owned_to
