SELECT coalesce(year::TEXT, 'TOTAL') AS year_label, coalesce(sum(gwh), 0)::DOUBLE AS gwh
FROM registered_years
WHERE capacity_mw IS NOT NULL
GROUP BY ROLLUP (year)
