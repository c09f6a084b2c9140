SELECT
    plant_id,
    year,
    cell AS gwh,
    median_gwh,
    CASE
        WHEN cell = max_gwh THEN 1
        WHEN cell <= median_gwh THEN 0.5 * cell / median_gwh
        ELSE 0.5 + 0.5 * (cell - median_gwh) / (max_gwh - median_gwh)
    END AS heat
FROM (
    SELECT
        plant_id,
        year,
        gwh::DOUBLE AS cell,
        median(gwh::DOUBLE) OVER (PARTITION BY year) AS median_gwh,
        max(gwh::DOUBLE) OVER (PARTITION BY year) AS max_gwh
    FROM registered_years
    WHERE capacity_mw IS NOT NULL AND gwh > 0 AND year IN (SELECT year FROM full_years)
)
