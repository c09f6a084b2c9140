SELECT local_date, local_hour, plant_id, production_mwh::DOUBLE AS production_mwh
FROM parsed_lines
WHERE local_date IS NOT NULL AND plant_id IS NOT NULL
