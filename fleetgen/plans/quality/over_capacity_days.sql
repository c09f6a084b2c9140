SELECT
    plant_id,
    local_date,
    count(*)::INT AS n_hours,
    max(mwh)::DOUBLE AS peak_mwh,
    sum(mwh - capacity_mw)::DOUBLE AS excess_mwh
FROM plant_hours
JOIN plants USING (plant_id)
WHERE capacity_mw > 0 AND mwh > capacity_mw
GROUP BY ALL
