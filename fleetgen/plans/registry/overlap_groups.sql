WITH RECURSIVE links AS (
    SELECT plant_a AS plant_id, plant_b AS other FROM mirrored_pairs
    UNION ALL
    SELECT plant_b, plant_a FROM mirrored_pairs
),
reach AS (
    SELECT plant_id, plant_id AS reached FROM links
    UNION
    SELECT r.plant_id, l.other FROM reach r JOIN links l ON l.plant_id = r.reached
)
SELECT *
FROM (SELECT plant_id, min(reached) AS group_id, count(*) AS n_members FROM reach GROUP BY ALL)
JOIN (SELECT plant_id, count(*) AS n_links FROM links GROUP BY ALL) USING (plant_id)
