WITH totals AS (SELECT company_id, local_date, sum(mwh) AS total FROM owned_days GROUP BY ALL),
spreads AS (
    SELECT company_id, plant_id, stddev_pop(coalesce(mwh, 0)) AS spread
    FROM (SELECT DISTINCT company_id, plant_id FROM owned_days)
    JOIN totals USING (company_id)
    LEFT JOIN owned_days USING (company_id, plant_id, local_date)
    GROUP BY ALL
)
SELECT *, plant_std_mwh / nullif(company_std_mwh, 0) AS diversification_ratio
FROM (
    SELECT company_id, count(*) AS n_days, stddev_pop(total) AS company_std_mwh
    FROM totals
    GROUP BY ALL
)
JOIN (
    SELECT company_id, count(*) AS n_plants, sum(spread) AS plant_std_mwh FROM spreads GROUP BY ALL
) USING (company_id)
