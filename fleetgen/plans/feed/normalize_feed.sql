SELECT
    request_date, attempt, local_date, local_hour, plant_id,
    production_mwh::DOUBLE AS production_mwh,
    registered
FROM typed_feed
