SELECT
    plant_id,
    strftime(local_date, '%Y-%m') AS period,
    count(*) AS n_repeated_slots,
    count(*) FILTER (n_values > 1) AS n_conflicting_slots,
    max(n_rows) AS max_rows,
    sum(n_rows - n_values)::BIGINT AS n_copies,
    sum(extra_mwh)::DOUBLE AS copied_mwh
FROM (
    SELECT
        plant_id, local_date, local_hour,
        count(*) AS n_rows,
        count(DISTINCT production_mwh) AS n_values,
        sum(production_mwh) - sum(DISTINCT production_mwh) AS extra_mwh
    FROM readings
    WHERE local_date IS NOT NULL AND local_hour IS NOT NULL
    GROUP BY ALL
)
WHERE n_rows > 1
GROUP BY ALL
