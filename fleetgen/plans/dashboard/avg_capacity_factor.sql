SELECT
    plant_id,
    round_even(sum(cf_pct) / count(*), 0)::BIGINT AS avg_cf_pct,
    CASE
        WHEN avg_cf_pct <= 0 THEN 0
        WHEN avg_cf_pct <= 40 THEN avg_cf_pct / 80
        WHEN avg_cf_pct <= 85 THEN 0.5 + (avg_cf_pct - 40) / 90
        WHEN avg_cf_pct > 85 THEN 1
    END AS heat
FROM yearly_factors
GROUP BY plant_id
