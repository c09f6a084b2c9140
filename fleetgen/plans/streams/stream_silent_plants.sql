SELECT *, coalesce(hours_silent >= 24, true) AS is_silent
FROM (
    SELECT
        plant_id,
        max(local_date) AS last_date,
        arg_max(local_hour, hour_no) AS last_hour,
        (SELECT max(hour_no) FROM plant_hours) - max(hour_no) AS hours_silent,
        (SELECT max(hour_no) FROM plant_hours) - max(hour_no) FILTER (production_mwh > 0)
            AS hours_idle
    FROM plants
    LEFT JOIN plant_hours USING (plant_id)
    LEFT JOIN readings USING (plant_id, local_date, local_hour)
    GROUP BY plant_id
)
