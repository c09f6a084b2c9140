-- Every stretch of unreported hours between two reported hours of one id.
SELECT
    plant_id,
    if(local_hour = 23, local_date + 1, local_date) AS start_date,
    (local_hour + 1) % 24 AS start_hour,
    lead(hour_no) OVER (PARTITION BY plant_id ORDER BY hour_no) - hour_no - 1 AS n_hours
FROM plant_hours
QUALIFY n_hours > 0
