-- The years in which some id has a plant-month in every month.
SELECT year FROM plant_months GROUP BY year HAVING count(DISTINCT month) = 12
