-- Response rows with each field parsed, or null where it cannot be.
SELECT
    *,
    coalesce(value, 0) AS production_mwh,
    coalesce(plant_id IN (SELECT plant_id FROM plants), false) AS registered
FROM (
    SELECT
        request_date,
        attempt,
        power_plant_name,
        try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d') AS DATE) AS local_date,
        CASE WHEN regexp_full_match(hour_text, '\d|([01]\d|2[0-3])(:00)?')
            THEN split_part(hour_text, ':', 1)::INT END AS local_hour,
        try_cast(regexp_extract(power_plant_name, '-(\d+)$', 1) AS BIGINT) AS plant_id,
        CASE WHEN regexp_full_match(total_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(total_text AS DECIMAL(18, 6)) END AS value
    FROM feed_rows
)
