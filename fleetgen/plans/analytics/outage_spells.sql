SELECT
    plant_id,
    min(local_date) AS start_date,
    arg_min(local_hour, hour_no) AS start_hour,
    count(*) AS n_hours,
    sum(mwh)::DOUBLE AS production_mwh
FROM (
    SELECT *, hour_no - row_number() OVER (PARTITION BY plant_id ORDER BY hour_no) AS spell
    FROM owned_hours
    WHERE mwh <= 0
)
GROUP BY plant_id, spell
HAVING count(*) >= 24
