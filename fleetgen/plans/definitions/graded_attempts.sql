-- Each recorded attempt's status, by its own rows.
SELECT *, status IN ('ok', 'partial_day') AS accepted
FROM (
    SELECT
        request_date, attempt, error_text, listed, n_registered, n_unreadable, n_expected,
        CASE
            WHEN error_text IS NOT NULL THEN 'api_error'
            WHEN n_registered IS NULL THEN 'empty_response'
            WHEN NOT list_has_all(listed, ['powerPlantName']) THEN 'schema_mismatch'
            WHEN NOT list_has_all(listed, ['date', 'hour', 'total']) THEN 'api_error'
            WHEN n_unreadable > 0 THEN 'api_error'
            WHEN 5 * n_registered < 4 * n_expected THEN 'partial_day'
            ELSE 'ok'
        END AS status
    FROM (
        SELECT DISTINCT
            *,
            coalesce(column_names, []) AS listed,
            24 * (SELECT count(*) FROM plants) AS n_expected
        FROM fetch_attempts
    )
    LEFT JOIN (
        SELECT
            request_date,
            attempt,
            count(*) FILTER (registered) AS n_registered,
            count(*) FILTER (plant_id IS NULL OR local_date IS NULL) AS n_unreadable
        FROM typed_feed
        GROUP BY ALL
    ) USING (request_date, attempt)
)
