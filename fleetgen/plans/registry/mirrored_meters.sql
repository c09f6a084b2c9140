WITH days AS (
    SELECT plant_id, local_date, list(mwh ORDER BY local_hour) AS hours, sum(mwh) AS day_mwh
    FROM plant_hours
    GROUP BY ALL
    HAVING count(*) = 24 AND max(mwh) > 0 AND min(mwh) < max(mwh)
)
SELECT
    plant_id,
    meter_id,
    count(*) AS n_days,
    min(local_date) AS first_date,
    max(local_date) AS last_date,
    sum(day_mwh)::DOUBLE AS mirrored_mwh
FROM (SELECT *, min(plant_id) OVER (PARTITION BY local_date, hours) AS meter_id FROM days)
WHERE plant_id != meter_id
GROUP BY ALL
HAVING count(*) >= 3
