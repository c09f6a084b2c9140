SELECT
    period,
    fuel_type,
    sum(mwh)::DOUBLE AS production_mwh,
    (row_number() OVER (ORDER BY period, fuel_type))::INT AS row_no
FROM registered_months
GROUP BY period, fuel_type
