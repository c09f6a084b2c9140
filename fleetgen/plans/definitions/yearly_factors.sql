-- Each listed plant's capacity factor in every full year. Dividing whole numbers keeps ties exact.
SELECT
    l.plant_id,
    l.year,
    coalesce(y.gwh, 0) AS gwh,
    round_even(coalesce(y.gwh, 0) * 10000000 / nullif(l.capacity_mw * 876000, 0), 0) AS cf_pct
FROM (SELECT *, unnest((SELECT list(year) FROM full_years)) AS year FROM listed_plants) l
LEFT JOIN registered_years y USING (plant_id, year)
