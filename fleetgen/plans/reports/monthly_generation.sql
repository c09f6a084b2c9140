SELECT
    year, month, plant_id, period, plant_name, fuel_type,
    capacity_mw::DOUBLE AS capacity_mw,
    plant_location,
    mwh::DOUBLE AS production_mwh
FROM plant_months
LEFT JOIN plants USING (plant_id)
