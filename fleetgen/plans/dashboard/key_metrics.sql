WITH latest AS (
    SELECT *
    FROM plant_months
    LEFT JOIN plants USING (plant_id)
    WHERE year = (SELECT max(year) FROM full_years)
),
best_plant AS (
    SELECT plant_name FROM latest WHERE plant_name IS NOT NULL
    GROUP BY plant_name ORDER BY sum(mwh) DESC, plant_name LIMIT 1
),
best_fuel AS (
    SELECT fuel_type, sum(mwh) AS fuel_mwh FROM latest WHERE fuel_type IS NOT NULL
    GROUP BY fuel_type ORDER BY fuel_mwh DESC, fuel_type LIMIT 1
)
SELECT
    max(year) AS latest_year,
    sum(mwh) / 1000 AS latest_gwh,
    (SELECT plant_name FROM best_plant) AS top_plant,
    (SELECT fuel_type FROM best_fuel) AS top_fuel,
    round_even((SELECT fuel_mwh FROM best_fuel) * 1000 / nullif(sum(mwh) * 10, 0), 0)::BIGINT
        AS top_fuel_pct,
    (SELECT coalesce(sum(capacity_mw), 0)::DOUBLE FROM plants) AS installed_mw,
    (SELECT count(DISTINCT plant_id) FROM registered_months) AS n_plants,
    (SELECT count(*) FROM readings) AS n_readings,
    (
        SELECT strftime(min(local_date), '%b %Y') || ' - ' || strftime(max(local_date), '%b %Y')
        FROM readings
    ) AS coverage
FROM latest
