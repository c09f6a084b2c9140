SELECT
    plant_id,
    period,
    mwh::DOUBLE AS gross_mwh,
    CASE WHEN sum(mwh) OVER peers > 0 THEN mwh::DOUBLE * 1000 * figure / sum(mwh) OVER peers END
        AS net_mwh
FROM registered_months
LEFT JOIN (
    SELECT company_id, year, fuel_type, sum(reported_gwh) AS figure
    FROM published_totals
    GROUP BY ALL
) USING (company_id, year, fuel_type)
WINDOW peers AS (PARTITION BY company_id, year, fuel_type)
