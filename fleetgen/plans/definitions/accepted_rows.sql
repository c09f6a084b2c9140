-- Registered plants' rows of each accepted day's deciding attempt.
SELECT request_date, attempt, local_date, local_hour, plant_id, production_mwh
FROM typed_feed
JOIN graded_days USING (request_date, attempt)
WHERE accepted AND registered
