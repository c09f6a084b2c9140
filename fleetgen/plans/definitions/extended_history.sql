-- The history after an ingest.
SELECT local_date, plant_id, production_mwh, false AS is_new FROM readings
UNION ALL
SELECT local_date, plant_id, production_mwh, true FROM new_rows
