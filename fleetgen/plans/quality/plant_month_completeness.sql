WITH expected AS (
    SELECT
        plant_id,
        unnest(generate_series(
            (SELECT min(local_date) FROM readings),
            least((SELECT max(local_date) FROM readings), owned_to),
            INTERVAL 1 DAY
        ))::DATE AS local_date
    FROM plants
)
SELECT
    plant_id,
    strftime(local_date, '%Y-%m') AS period,
    (24 * count(DISTINCT local_date))::INT AS expected_hours,
    count(local_hour)::INT AS reported_hours,
    100 * reported_hours / expected_hours AS complete_pct
FROM expected
LEFT JOIN plant_hours USING (plant_id, local_date)
GROUP BY plant_id, period
