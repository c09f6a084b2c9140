WITH described AS (
    SELECT
        *,
        plant_id::VARCHAR AS subject,
        (SELECT coalesce(sum(mwh), 0) / 1000 FROM plant_months WHERE plant_id = p.plant_id) AS gwh,
        (SELECT max(year) FROM full_years) AS year
    FROM plants p
)
SELECT
    'coverage_start' AS kind,
    min(local_date)::VARCHAR AS subject,
    NULL::DOUBLE AS gwh,
    format('The readings start on {}.', min(local_date)) AS note
FROM readings
HAVING count(local_date) > 0
UNION ALL
SELECT 'partial_year', year::VARCHAR, sum(mwh) / 1000, year || ' lacks whole months of readings.'
FROM plant_months
WHERE year NOT IN (SELECT year FROM full_years)
GROUP BY year
UNION ALL
SELECT DISTINCT 'absent_fuel', fuel_type, NULL, fuel_type || ' is published but not metered.'
FROM published_totals
WHERE reported_gwh > 0 AND fuel_type NOT IN (SELECT fuel_type FROM plants)
UNION ALL
SELECT 'sold', subject, gwh, plant_name || ' was sold, and counts through ' || owned_to || ' only.'
FROM described
WHERE owned_to IS NOT NULL
UNION ALL
SELECT 'unrated', subject, gwh, plant_name || ' has no known capacity, and so no capacity factor.'
FROM described
WHERE capacity_mw IS NULL OR capacity_mw = 0
UNION ALL
SELECT 'dormant', subject, d.gwh, format('{} hardly ran in {}.', d.plant_name, year)
FROM described d
LEFT JOIN registered_years y USING (plant_id, year)
WHERE year IS NOT NULL
    AND d.capacity_mw > 0
    AND (owned_to IS NULL OR owned_to >= make_date(year, 12, 31))
    AND 100 * coalesce(y.mwh, 0) < d.capacity_mw * 8760
