WITH sides AS (
    SELECT local_date, plant_id, production_mwh, true AS is_stored FROM readings
    UNION ALL
    SELECT local_date, plant_id, production_mwh, false
    FROM accepted_rows
    WHERE local_date = request_date
),
compared AS (
    SELECT
        local_date,
        plant_id,
        count(*) FILTER (is_stored) AS n_stored,
        count(*) FILTER (NOT is_stored) AS n_delivered,
        sum(if(is_stored, production_mwh, 0)) AS stored_mwh,
        sum(if(is_stored, 0, production_mwh)) AS delivered_mwh
    FROM sides
    WHERE plant_id IN (SELECT plant_id FROM plants)
        AND local_date IN (SELECT request_date FROM graded_days WHERE accepted)
        AND local_date IN (SELECT local_date FROM readings)
    GROUP BY ALL
)
SELECT
    * REPLACE (stored_mwh::DOUBLE AS stored_mwh, delivered_mwh::DOUBLE AS delivered_mwh),
    CASE WHEN n_stored = 0 THEN 'added' WHEN n_delivered = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind
FROM compared
WHERE n_stored <> n_delivered OR stored_mwh <> delivered_mwh
