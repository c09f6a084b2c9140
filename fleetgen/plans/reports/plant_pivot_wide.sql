WITH titles AS (SELECT DISTINCT plant_id, plant_name FROM registered_months)
SELECT
    'Year-Month' AS line_label,
    coalesce(string_agg(plant_name, '|' ORDER BY plant_name, plant_id), '') AS cells
FROM titles
UNION ALL
SELECT period, string_agg(coalesce(mwh, 0)::VARCHAR, '|' ORDER BY t.plant_name, plant_id)
FROM (
    SELECT *, unnest((SELECT list(DISTINCT period) FROM registered_months)) AS period FROM titles
) t
LEFT JOIN registered_months USING (plant_id, period)
GROUP BY period
