SELECT
    grouping(year, fuel_type, plant_location)::INT AS rolled_up,
    year, fuel_type, plant_location,
    sum(mwh)::DOUBLE AS production_mwh,
    count(DISTINCT plant_id) AS n_plants
FROM registered_months
GROUP BY CUBE (year, fuel_type, plant_location)
HAVING count(*) > 0
