-- Dated readings of all ids, without the days after a plant's sale.
SELECT r.*
FROM readings r
LEFT JOIN plants p USING (plant_id)
WHERE local_date IS NOT NULL AND (owned_to IS NULL OR local_date <= owned_to)
