WITH shares AS (
    SELECT
        period, year, month, fuel_type,
        sum(mwh) AS fuel_mwh,
        round_even(
            sum(mwh) * 10000 / nullif(sum(sum(mwh)) OVER (PARTITION BY period) * 10, 0), 0
        ) AS per_mille
    FROM registered_months
    GROUP BY period, year, month, fuel_type
)
SELECT
    s.period,
    s.fuel_type,
    s.fuel_mwh::DOUBLE AS production_mwh,
    s.per_mille / 10 AS share_pct,
    (s.per_mille - earlier.per_mille) / 10 AS shift_points
FROM shares s
LEFT JOIN shares earlier
    ON earlier.fuel_type = s.fuel_type AND earlier.month = s.month AND earlier.year = s.year - 1
