SELECT
    plant_id,
    year,
    plant_name,
    mwh / 1000 AS gwh,
    capacity_mw::DOUBLE AS capacity_mw,
    coalesce(round_even(mwh * 10000 / nullif(capacity_mw * 876000, 0), 0), 0)::BIGINT AS cf_pct
FROM registered_years
WHERE year = (SELECT max(year) FROM full_years)
ORDER BY mwh DESC, plant_name
LIMIT 1
