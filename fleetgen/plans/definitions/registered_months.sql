-- The plant-months of registered plants, with their attributes.
SELECT * FROM plant_months JOIN plants USING (plant_id)
