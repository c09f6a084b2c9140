-- Registered plants' plant-hours on the days they were owned.
SELECT h.*, fuel_type, strftime(local_date, '%Y-%m') AS period
FROM plant_hours h
JOIN plants USING (plant_id)
WHERE owned_to IS NULL OR local_date <= owned_to
