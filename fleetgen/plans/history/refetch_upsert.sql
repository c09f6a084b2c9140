WITH incoming AS (
    SELECT * FROM accepted_rows WHERE local_hour IS NOT NULL AND local_date = request_date
),
merged AS (
    SELECT local_date, plant_id, production_mwh, false AS is_incoming
    FROM readings
    ANTI JOIN incoming USING (local_date, local_hour, plant_id)
    UNION ALL
    SELECT local_date, plant_id, production_mwh, true FROM incoming
)
SELECT
    local_date,
    plant_id,
    count(*) AS n_rows,
    count(*) FILTER (is_incoming) AS n_incoming,
    sum(production_mwh)::DOUBLE AS production_mwh
FROM merged
WHERE local_date IS NOT NULL
GROUP BY ALL
