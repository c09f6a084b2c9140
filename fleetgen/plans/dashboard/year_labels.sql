SELECT
    year,
    count(DISTINCT month)::INT AS n_months,
    n_months = 12 AS is_full,
    year || if(is_full, '', '*') AS label,
    (SELECT 'Avg ' || min(year) || '-' || right(max(year)::TEXT, 2) FROM full_years) AS avg_label
FROM plant_months
GROUP BY year
