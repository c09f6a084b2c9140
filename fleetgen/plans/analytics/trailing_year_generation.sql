SELECT
    m.plant_id,
    m.period,
    count(*)::INT AS n_months,
    sum(s.mwh)::DOUBLE AS trailing_mwh,
    CASE WHEN count(*) = 12 AND m.capacity_mw > 0
        THEN round_even(sum(s.mwh) * 10000 / (m.capacity_mw * 876000), 0)::BIGINT
    END AS cf_pct
FROM registered_months m
JOIN plant_months s
    ON s.plant_id = m.plant_id AND (m.year - s.year) * 12 + m.month - s.month BETWEEN 0 AND 11
GROUP BY m.plant_id, m.period, m.capacity_mw
