-- The usable entries of the annual reports.
SELECT company_id, report_year AS year, entry.fuel_type, entry.reported_gwh
FROM (SELECT *, unnest(totals) AS entry FROM annual_reports)
WHERE entry.fuel_type IS NOT NULL AND entry.reported_gwh IS NOT NULL
