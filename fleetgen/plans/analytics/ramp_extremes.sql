SELECT
    h.plant_id,
    h.period,
    count(*) AS n_steps,
    max(h.mwh - earlier.mwh)::DOUBLE AS max_step_mwh,
    min(h.mwh - earlier.mwh)::DOUBLE AS min_step_mwh,
    avg(abs(h.mwh - earlier.mwh))::DOUBLE AS mean_abs_step_mwh
FROM owned_hours h
JOIN owned_hours earlier ON earlier.plant_id = h.plant_id AND earlier.hour_no = h.hour_no - 1
GROUP BY ALL
