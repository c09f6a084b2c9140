WITH merged AS (
    SELECT local_date, plant_id, production_mwh, true AS is_added
    FROM parsed_lines
    ANTI JOIN readings USING (local_date, local_hour, plant_id)
    WHERE local_date IS NOT NULL AND local_hour IS NOT NULL AND plant_id IS NOT NULL
    UNION ALL
    SELECT local_date, plant_id, production_mwh, false FROM readings
)
SELECT
    local_date,
    plant_id,
    count(*) FILTER (is_added) AS n_added,
    (sum(production_mwh) FILTER (is_added))::DOUBLE AS added_mwh,
    count(*) AS n_rows,
    sum(production_mwh)::DOUBLE AS production_mwh
FROM merged
GROUP BY ALL
HAVING bool_or(is_added)
