SELECT
    period, plant_id, plant_name, fuel_type,
    capacity_mw::DOUBLE AS capacity_mw,
    plant_location,
    mwh::DOUBLE AS production_mwh,
    row_number() OVER (ORDER BY period, plant_name NULLS LAST, plant_id) AS row_no
FROM plant_months
LEFT JOIN plants USING (plant_id)
