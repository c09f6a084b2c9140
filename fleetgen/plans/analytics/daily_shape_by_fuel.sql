SELECT
    fuel_type,
    month(local_date)::INT AS month,
    local_hour,
    count(*) AS n_days,
    avg(fuel_mwh)::DOUBLE AS mean_mwh,
    min(fuel_mwh)::DOUBLE AS min_mwh,
    max(fuel_mwh)::DOUBLE AS max_mwh
FROM (SELECT fuel_type, local_date, local_hour, sum(mwh) AS fuel_mwh FROM owned_hours GROUP BY ALL)
GROUP BY ALL
