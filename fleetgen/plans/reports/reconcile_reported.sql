SELECT
    year,
    fuel_type,
    reported::DOUBLE AS reported_gwh,
    ours::DOUBLE AS our_gwh,
    diff::DOUBLE AS diff_gwh,
    round_even(diff * 10000 / nullif(reported * 10, 0), 0) / 10 AS diff_pct,
    CASE
        WHEN diff < -50 THEN 'shortfall'
        WHEN diff > 50 THEN 'excess'
        WHEN abs(diff) < 10 THEN 'match'
        ELSE 'unflagged'
    END AS band
FROM fuel_differences
