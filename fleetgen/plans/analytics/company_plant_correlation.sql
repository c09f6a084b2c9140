SELECT
    a.plant_id AS plant_a,
    b.plant_id AS plant_b,
    company_id,
    count(*) AS n_days,
    CASE WHEN min(a.mwh) < max(a.mwh) AND min(b.mwh) < max(b.mwh) THEN corr(a.mwh, b.mwh) END
        AS correlation
FROM owned_days a
JOIN owned_days b USING (company_id, local_date)
WHERE a.plant_id < b.plant_id
GROUP BY ALL
HAVING count(*) >= 30
