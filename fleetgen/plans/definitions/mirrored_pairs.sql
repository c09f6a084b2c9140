-- Pairs of ids with the same whole, varying, productive day on at least three days.
WITH days AS (
    SELECT plant_id, local_date, list(mwh ORDER BY local_hour) AS hours, sum(mwh) AS day_mwh
    FROM plant_hours
    GROUP BY ALL
    HAVING count(*) = 24 AND max(mwh) > 0 AND min(mwh) < max(mwh)
)
SELECT
    a.plant_id AS plant_a,
    b.plant_id AS plant_b,
    count(*) AS n_days,
    min(local_date) AS first_date,
    max(local_date) AS last_date,
    sum(a.day_mwh)::DOUBLE AS mirrored_mwh
FROM days a
JOIN days b USING (local_date, hours)
WHERE a.plant_id < b.plant_id
GROUP BY ALL
HAVING count(*) >= 3
