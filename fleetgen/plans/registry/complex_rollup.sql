WITH RECURSIVE members AS (
    SELECT plant_id AS root_plant_id, plant_id, capacity_mw
    FROM plants
    WHERE parent_plant_id IS NULL OR parent_plant_id NOT IN (SELECT plant_id FROM plants)
    UNION ALL
    SELECT m.root_plant_id, p.plant_id, p.capacity_mw
    FROM members m
    JOIN plants p ON p.parent_plant_id = m.plant_id
)
SELECT *
FROM (
    SELECT root_plant_id, year, round_even(sum(mwh) * 0.001, 1)::DOUBLE AS gwh
    FROM plant_months
    JOIN members USING (plant_id)
    GROUP BY ALL
)
JOIN (
    SELECT
        root_plant_id,
        count(*) AS n_members,
        count(*) - count(capacity_mw) AS n_unrated,
        sum(capacity_mw)::DOUBLE AS known_mw
    FROM members
    GROUP BY ALL
) USING (root_plant_id)
