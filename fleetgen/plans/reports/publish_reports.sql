SELECT
    'summary' AS report,
    count(DISTINCT period) AS n_rows,
    coalesce(sum(mwh), 0)::DOUBLE AS total_mwh
FROM plant_months
UNION ALL
SELECT 'by_plant', count(*), coalesce(sum(mwh), 0) FROM plant_months
UNION ALL
SELECT 'plant_pivot', count(DISTINCT period) * count(DISTINCT plant_id), coalesce(sum(mwh), 0)
FROM registered_months
UNION ALL
SELECT 'by_fuel', count(DISTINCT (period, fuel_type)), coalesce(sum(mwh), 0) FROM registered_months
UNION ALL
SELECT 'raw_sample', least(count(*), 50000), NULL FROM readings
UNION ALL
SELECT 'validation', count(DISTINCT (year, fuel_type)), NULL FROM published_totals
UNION ALL
SELECT 'metadata', 7, NULL
UNION ALL
SELECT 'plant_reference', count(*), NULL FROM plants
