SELECT
    period,
    sum(mwh)::DOUBLE AS production_mwh,
    (row_number() OVER (ORDER BY period))::INT AS row_no
FROM plant_months
GROUP BY period
