SELECT
    plant_id,
    power_plant_name,
    plant_name,
    min(request_date) AS first_date,
    max(request_date) AS last_date,
    count(*) AS n_rows
FROM typed_feed
LEFT JOIN plants USING (plant_id)
GROUP BY ALL
