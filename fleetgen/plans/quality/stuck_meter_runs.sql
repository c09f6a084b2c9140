SELECT
    plant_id,
    min(local_date) AS start_date,
    arg_min(local_hour, hour_no) AS start_hour,
    count(*) AS n_hours,
    mwh::DOUBLE AS production_mwh
FROM (
    SELECT *, hour_no - row_number() OVER (PARTITION BY plant_id, mwh ORDER BY hour_no) AS run
    FROM plant_hours
    WHERE mwh > 0
)
GROUP BY plant_id, mwh, run
HAVING count(*) >= 6
