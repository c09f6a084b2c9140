-- Graded days with the reason for their status.
SELECT
    *,
    CASE
        WHEN error_text IS NOT NULL THEN left(error_text, 120)
        WHEN status = 'ok' THEN ''
        WHEN status = 'partial_day'
            THEN format('got {} rows, expected ~{}', n_registered, n_expected)
        WHEN status = 'empty_response' THEN 'no rows were delivered'
        WHEN status = 'schema_mismatch'
            THEN concat('columns received: ', array_to_string(listed, ', '))
        WHEN len(missing) > 0 THEN 'columns missing: ' || array_to_string(missing, ', ')
        ELSE n_unreadable || ' rows lack a valid plant id or date'
    END AS detail
FROM (
    SELECT *, [c FOR c IN ['date', 'hour', 'total'] IF NOT list_has_all(listed, [c])] AS missing
    FROM graded_days
)
