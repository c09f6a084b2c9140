SELECT * REPLACE (gwh::DOUBLE AS gwh, total_gwh::DOUBLE AS total_gwh) FROM annual_cells
