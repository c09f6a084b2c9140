SELECT
    plant_id,
    company_id,
    count(*) AS n_days,
    if(min(own) < max(own) AND min(rest) < max(rest), corr(own, rest), NULL) AS correlation
FROM (
    SELECT a.plant_id, company_id, local_date, a.mwh AS own, sum(b.mwh) AS rest
    FROM owned_days a
    JOIN owned_days b USING (company_id, local_date)
    WHERE a.plant_id != b.plant_id
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 30
