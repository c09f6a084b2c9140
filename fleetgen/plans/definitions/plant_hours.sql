-- Each id's output per date and hour. hour_no runs on across days.
SELECT
    plant_id, local_date, local_hour,
    (local_date - DATE '1970-01-01') * 24 + local_hour AS hour_no,
    sum(production_mwh) AS mwh
FROM readings
WHERE local_date IS NOT NULL AND local_hour BETWEEN 0 AND 23
GROUP BY ALL
