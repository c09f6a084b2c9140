SELECT
    (row_number() OVER (
        ORDER BY local_date NULLS LAST, local_hour NULLS LAST, plant_id, production_mwh
    ))::INT AS row_no,
    local_date, local_hour, plant_name, plant_id,
    production_mwh::DOUBLE AS production_mwh
FROM readings
LEFT JOIN plants USING (plant_id)
QUALIFY row_no <= 50000
