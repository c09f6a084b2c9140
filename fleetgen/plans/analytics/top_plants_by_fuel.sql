SELECT
    year,
    fuel_type,
    (row_number() OVER (peers ORDER BY mwh DESC, plant_name))::INT AS plant_rank,
    plant_id,
    mwh::DOUBLE AS production_mwh,
    round_even(mwh * 10000 / nullif(sum(mwh) OVER peers * 10, 0), 0) / 10 AS share_pct
FROM registered_years
WINDOW peers AS (PARTITION BY year, fuel_type)
QUALIFY plant_rank <= 3
