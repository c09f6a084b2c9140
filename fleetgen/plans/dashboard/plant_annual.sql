SELECT
    plant_id, year, plant_name, fuel_type,
    capacity_mw::DOUBLE AS capacity_mw,
    gwh::DOUBLE AS gwh,
    n_months
FROM registered_years
