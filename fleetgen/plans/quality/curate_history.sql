WITH placed AS (
    SELECT
        coalesce(p.plant_id, r.plant_id) AS plant_id,
        local_date, local_hour, production_mwh, capacity_mw, parent_plant_id,
        CASE
            WHEN local_date IS NULL OR (local_hour BETWEEN 0 AND 23) IS NOT TRUE THEN 'untimed'
            WHEN p.plant_id IS NULL THEN 'unregistered'
            WHEN local_date > owned_to THEN 'sold'
        END AS fault
    FROM readings r
    LEFT JOIN (SELECT * FROM chain_ends WHERE old_plant_id NOT IN (SELECT plant_id FROM plants)) e
        ON e.old_plant_id = r.plant_id
    LEFT JOIN plants p ON p.plant_id = coalesce(e.final_plant_id, r.plant_id)
),
single AS (
    SELECT
        *,
        coalesce(fault, CASE
            WHEN min(production_mwh) OVER slot = max(production_mwh) OVER slot
                AND row_number() OVER slot > 1 THEN 'copy'
        END) AS own_outcome
    FROM placed
    WINDOW slot AS (PARTITION BY plant_id, local_date, local_hour)
),
hours AS (
    SELECT
        plant_id, local_date, local_hour, capacity_mw, parent_plant_id,
        (local_date - DATE '1970-01-01') * 24 + local_hour AS hour_no,
        count(*) AS n_rows,
        sum(production_mwh) AS mwh
    FROM single
    WHERE own_outcome IS NULL
    GROUP BY ALL
),
telling_days AS (
    SELECT plant_id, parent_plant_id, local_date, list(mwh ORDER BY local_hour) AS profile
    FROM hours
    GROUP BY ALL
    HAVING count(*) = 24 AND max(mwh) > 0 AND min(mwh) < max(mwh)
),
mirrors AS (
    SELECT child.plant_id, local_date, true AS is_mirrored
    FROM telling_days child
    JOIN telling_days parent USING (local_date, profile)
    WHERE parent.plant_id = child.parent_plant_id AND parent.plant_id != child.plant_id
),
outcomes AS (
    SELECT
        plant_id, local_date, n_rows, mwh,
        CASE
            WHEN is_mirrored THEN 'mirrored'
            WHEN capacity_mw > 0 AND mwh > capacity_mw THEN 'over_capacity'
            WHEN mwh > 0 AND count(*) OVER (PARTITION BY plant_id, mwh, run) >= 6 THEN 'stuck'
            ELSE 'kept'
        END AS outcome
    FROM (
        SELECT *, hour_no - row_number() OVER (PARTITION BY plant_id, mwh ORDER BY hour_no) AS run
        FROM hours
    )
    LEFT JOIN mirrors USING (plant_id, local_date)
    UNION ALL
    SELECT plant_id, local_date, 1, production_mwh, own_outcome
    FROM single
    WHERE own_outcome IS NOT NULL
)
SELECT
    plant_id,
    coalesce(strftime(local_date, '%Y-%m'), 'undated') AS period,
    outcome,
    sum(n_rows)::BIGINT AS n_rows,
    sum(mwh)::DOUBLE AS production_mwh
FROM outcomes
GROUP BY ALL
