-- Each published year and fuel, with the metered GWh and their difference.
SELECT year, fuel_type, reported, coalesce(gwh, 0) AS ours, ours - reported AS diff
FROM (SELECT year, fuel_type, sum(reported_gwh) AS reported FROM published_totals GROUP BY ALL)
LEFT JOIN (
    SELECT year, fuel_type, round_even(sum(mwh) * 0.001, 1) AS gwh
    FROM registered_months
    GROUP BY ALL
) USING (year, fuel_type)
