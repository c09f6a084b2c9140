SELECT
    company_id,
    report_year,
    entry_no::INT AS entry_no,
    entry.fuel_type,
    entry.reported_gwh::DOUBLE AS reported_gwh
FROM (
    SELECT *, unnest(totals) AS entry, generate_subscripts(totals, 1) AS entry_no
    FROM annual_reports
)
