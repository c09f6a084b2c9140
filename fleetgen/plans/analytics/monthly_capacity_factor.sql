SELECT
    plant_id, period, fuel_type, owned_hours,
    per_mille / 10 AS cf_pct,
    median(per_mille) OVER (PARTITION BY period, fuel_type) / 10 AS peer_median_pct,
    (rank() OVER (PARTITION BY period, fuel_type ORDER BY per_mille DESC))::INT AS peer_rank
FROM (
    SELECT
        *,
        (24 * day(least(last_day(make_date(year, month, 1)), owned_to)))::INT AS owned_hours,
        round_even(mwh * 100000 / (capacity_mw * 100 * owned_hours), 0) AS per_mille
    FROM registered_months
    WHERE capacity_mw > 0
)
