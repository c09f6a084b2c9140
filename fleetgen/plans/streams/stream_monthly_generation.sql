SELECT period, plant_id, n_rows, mwh::DOUBLE AS production_mwh FROM plant_months
