SELECT * REPLACE (production_mwh::DOUBLE AS production_mwh) FROM accepted_rows
