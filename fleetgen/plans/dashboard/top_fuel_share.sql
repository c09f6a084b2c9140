SELECT
    year,
    fuel_type,
    fuel_mwh / 1000 AS gwh,
    round_even(fuel_mwh * 1000 / nullif(fleet_mwh * 10, 0), 0)::BIGINT AS share_pct
FROM (SELECT year, fuel_type, sum(mwh) AS fuel_mwh FROM registered_months GROUP BY ALL)
JOIN (SELECT year, sum(mwh) AS fleet_mwh FROM plant_months GROUP BY year) USING (year)
WHERE year = (SELECT max(year) FROM full_years)
ORDER BY fuel_mwh DESC, fuel_type
LIMIT 1
