SELECT
    m.plant_id,
    m.year,
    count(*)::INT AS n_months,
    sum(m.mwh)::DOUBLE AS current_mwh,
    sum(earlier.mwh)::DOUBLE AS previous_mwh,
    CASE WHEN sum(earlier.mwh) > 0
        THEN round_even(sum(m.mwh - earlier.mwh) * 10000 / (sum(earlier.mwh) * 10), 0) / 10
    END AS change_pct
FROM registered_months m
JOIN registered_months earlier
    ON earlier.plant_id = m.plant_id AND earlier.month = m.month AND earlier.year = m.year - 1
GROUP BY m.plant_id, m.year
