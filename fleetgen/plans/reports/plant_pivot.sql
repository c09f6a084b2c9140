WITH grid AS (
    SELECT
        plant_name,
        (row_number() OVER (ORDER BY plant_name))::INT AS column_no,
        unnest((SELECT list(DISTINCT period) FROM registered_months)) AS period
    FROM (SELECT DISTINCT plant_name FROM registered_months)
)
SELECT period, plant_name, column_no, coalesce(mwh, 0)::DOUBLE AS production_mwh
FROM grid
LEFT JOIN registered_months USING (period, plant_name)
