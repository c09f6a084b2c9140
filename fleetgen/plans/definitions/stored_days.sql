-- Rows and ids per stored day, against 80% of 24 rows for each registered plant.
SELECT *, 5 * n_rows >= 4 * expected_rows AS is_complete
FROM (
    SELECT
        local_date,
        count(*) AS n_rows,
        count(DISTINCT plant_id) AS n_ids,
        24 * (SELECT count(*) FROM plants) AS expected_rows
    FROM readings
    WHERE local_date IS NOT NULL
    GROUP BY local_date
)
