-- Each listed plant's GWh in every year that any id covers, 0 where it has none.
SELECT l.plant_id, l.year, l.plant_name, coalesce(y.gwh, 0) AS gwh, l.total_gwh, l.plant_rank
FROM (
    SELECT *, unnest((SELECT list(DISTINCT year) FROM plant_months)) AS year FROM listed_plants
) l
LEFT JOIN registered_years y USING (plant_id, year)
