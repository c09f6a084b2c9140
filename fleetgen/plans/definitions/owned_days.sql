-- Registered plants' output on each day they were owned.
SELECT plant_id, company_id, local_date, sum(production_mwh) AS mwh
FROM owned_readings
JOIN plants USING (plant_id)
GROUP BY ALL
