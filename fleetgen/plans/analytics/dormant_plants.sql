SELECT
    p.plant_id,
    p.year,
    p.capacity_mw::DOUBLE AS capacity_mw,
    coalesce(y.mwh, 0)::DOUBLE AS production_mwh,
    (
        SELECT max(local_date)
        FROM readings r
        WHERE r.plant_id = p.plant_id AND r.production_mwh > 0
    ) AS last_output_date
FROM (SELECT *, (SELECT max(year) FROM full_years) AS year FROM plants) p
LEFT JOIN registered_years y USING (plant_id, year)
WHERE p.year IS NOT NULL
    AND p.capacity_mw > 0
    AND (owned_to IS NULL OR owned_to >= make_date(p.year, 12, 31))
    AND 100 * coalesce(y.mwh, 0) < p.capacity_mw * 8760
