SELECT
    plant_id,
    year,
    gwh::DOUBLE AS gwh,
    cf_pct::BIGINT AS cf_pct,
    CASE
        WHEN cf_pct <= 0 THEN 0
        WHEN cf_pct <= 40 THEN cf_pct / 80
        WHEN cf_pct <= 85 THEN 0.5 + (cf_pct - 40) / 90
        WHEN cf_pct > 85 THEN 1
    END AS heat
FROM yearly_factors
