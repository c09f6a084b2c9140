-- Each retired id's last successor. A chain that loops has no row.
WITH RECURSIVE walk AS (
    SELECT old_plant_id, new_plant_id AS reached, [old_plant_id] AS path FROM plant_id_changes
    UNION ALL
    SELECT w.old_plant_id, c.new_plant_id, list_append(w.path, w.reached)
    FROM walk w
    JOIN plant_id_changes c ON c.old_plant_id = w.reached
    WHERE NOT list_contains(w.path, w.reached)
)
SELECT old_plant_id, reached AS final_plant_id, len(path)::INT AS n_changes
FROM walk
WHERE reached NOT IN (SELECT old_plant_id FROM plant_id_changes)
