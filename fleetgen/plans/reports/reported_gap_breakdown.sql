WITH credited AS (
    SELECT
        p.plant_id, fuel_type, local_date, hour_no, mwh,
        h.plant_id = p.plant_id AS is_own_id,
        if(capacity_mw > 0, least(mwh, capacity_mw), mwh) AS possible
    FROM plant_hours h
    LEFT JOIN plant_id_changes c ON c.old_plant_id = h.plant_id
    LEFT JOIN chain_ends e ON e.old_plant_id = h.plant_id
    JOIN plants p ON p.plant_id = if(c.old_plant_id IS NULL, h.plant_id, e.final_plant_id)
    WHERE owned_to IS NULL OR local_date <= owned_to
),
expected AS (
    SELECT plant_id, fuel_type, unnest(range(min(hour_no), max(hour_no) + 1)) AS hour_no
    FROM credited
    GROUP BY plant_id, fuel_type
),
sums AS (
    SELECT
        plant_id,
        fuel_type,
        last_day(DATE '1970-01-01' + floor(hour_no / 24)::INT) AS month,
        coalesce(sum(if(is_own_id, mwh - possible, 0)), 0) AS impossible,
        coalesce(sum(if(is_own_id, 0, possible)), 0) AS retired,
        sum(possible) AS total,
        nullif(count(DISTINCT hour_no) FILTER (mwh IS NOT NULL), 0) AS n_reported,
        count(*) FILTER (mwh IS NULL) AS n_missing
    FROM expected
    LEFT JOIN credited USING (plant_id, fuel_type, hour_no)
    GROUP BY ALL
),
months AS (
    SELECT
        year(month) AS year, fuel_type, impossible, retired,
        n_missing * coalesce(
            total / n_reported,
            sum(total) OVER plant_year / sum(n_reported) OVER plant_year,
            sum(total) OVER plant / sum(n_reported) OVER plant
        ) AS missing
    FROM sums
    WINDOW plant AS (PARTITION BY plant_id), plant_year AS (PARTITION BY plant_id, year(month))
)
SELECT
    year::INT AS year,
    fuel_type,
    diff::DOUBLE AS diff_gwh,
    coalesce(sum(impossible), 0) / 1000 AS impossible_gwh,
    coalesce(sum(retired), 0) / 1000 AS retired_id_gwh,
    coalesce(sum(missing), 0) / 1000 AS missing_hours_gwh,
    diff + coalesce(sum(retired + missing - impossible), 0) / 1000 AS remaining_gwh
FROM fuel_differences
LEFT JOIN months USING (year, fuel_type)
GROUP BY year, fuel_type, diff
