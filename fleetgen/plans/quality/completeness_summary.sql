SELECT
    (SELECT count(*) FROM plants) AS n_plants,
    24 * (SELECT count(*) FROM plants) AS expected_rows,
    count(*) AS n_days,
    count(*) FILTER (is_complete) AS n_complete,
    n_days - n_complete AS n_partial,
    if(n_days = 0, 0, round_even(1000 * n_complete / n_days, 0) / 10) AS complete_pct
FROM stored_days
