WITH compared AS (
    SELECT company_id, year, fuel_type, reported, ours, coalesce(ours, 0) - reported AS diff
    FROM (
        SELECT company_id, year, fuel_type, sum(reported_gwh) AS reported
        FROM published_totals
        GROUP BY ALL
    )
    FULL JOIN (
        SELECT company_id, year, fuel_type, round_even(sum(mwh) * 0.001, 1) AS ours
        FROM registered_months
        WHERE company_id IS NOT NULL
        GROUP BY ALL
    ) USING (company_id, year, fuel_type)
)
SELECT
    company_id,
    year,
    fuel_type,
    reported::DOUBLE AS reported_gwh,
    ours::DOUBLE AS our_gwh,
    diff::DOUBLE AS diff_gwh,
    CASE
        WHEN reported IS NULL THEN 'unpublished'
        WHEN diff < -50 THEN 'shortfall'
        WHEN diff > 50 THEN 'excess'
        WHEN abs(diff) < 10 THEN 'match'
        ELSE 'unflagged'
    END AS band
FROM compared
