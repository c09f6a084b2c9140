WITH missing AS (
    SELECT plant_id, unnest(range(min(hour_no), max(hour_no - local_hour) + 24)) AS hour_no
    FROM plant_hours
    GROUP BY plant_id
    EXCEPT
    SELECT plant_id, hour_no FROM plant_hours
)
SELECT
    local_date,
    count(DISTINCT plant_id) AS n_plants,
    count(*) AS n_missing_hours,
    coalesce(sum(greatest(capacity_mw, 0)), 0)::DOUBLE AS at_stake_mwh
FROM (SELECT plant_id, DATE '1970-01-01' + floor(hour_no / 24)::INT AS local_date FROM missing)
JOIN plants USING (plant_id)
WHERE owned_to IS NULL OR local_date <= owned_to
GROUP BY local_date
