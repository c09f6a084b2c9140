SELECT
    plant_id,
    year,
    exceeded_pct::INT AS exceeded_pct,
    len(hours) AS n_hours,
    hours[greatest(ceil(exceeded_pct * len(hours) / 100), 1)::INT]::DOUBLE AS production_mwh
FROM (
    SELECT
        plant_id,
        year(local_date)::INT AS year,
        list(mwh ORDER BY mwh DESC) AS hours,
        unnest(range(0, 101, 10)) AS exceeded_pct
    FROM owned_hours
    GROUP BY plant_id, year
)
