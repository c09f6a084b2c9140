SELECT plant_id, plant_name, fuel_type, capacity_mw::DOUBLE AS capacity_mw, plant_location
FROM plants
