-- The plants that the dashboard lists, ranked by the latest full year.
SELECT *, (row_number() OVER (ORDER BY latest_gwh DESC, plant_name))::INT AS plant_rank
FROM (
    SELECT
        plant_id, plant_name, fuel_type, capacity_mw,
        sum(gwh) AS total_gwh,
        coalesce(sum(gwh) FILTER (year = (SELECT max(year) FROM full_years)), 0) AS latest_gwh
    FROM registered_years
    WHERE capacity_mw IS NOT NULL
    GROUP BY plant_id, plant_name, fuel_type, capacity_mw
)
