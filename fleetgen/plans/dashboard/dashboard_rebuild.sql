SELECT 'annual' AS section, plant_id, year AS column_no, gwh::DOUBLE AS cell_value
FROM annual_cells
UNION ALL
SELECT 'capacity_factor', plant_id, year, cf_pct FROM yearly_factors
UNION ALL
SELECT 'seasonality', plant_id, month, coalesce(mean_mwh, 0)
FROM (SELECT plant_id, unnest(range(1, 13))::INT AS month FROM listed_plants)
LEFT JOIN seasonal_means USING (plant_id, month)
