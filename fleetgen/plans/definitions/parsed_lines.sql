-- The lines of CSV exports with each field parsed; all null unless a line has four fields.
SELECT
    file_name, line_no, line_text, has_four_fields,
    try_cast(regexp_extract(trim(f.day, '"'), '^\d{4}-\d\d-\d\d') AS DATE) AS local_date,
    CASE WHEN regexp_full_match(trim(f.hour, '"'), '\d|([01]\d|2[0-3])(:00)?')
        THEN split_part(trim(f.hour, '"'), ':', 1)::INT END AS local_hour,
    try_cast(regexp_extract(trim(f.id, '"'), '^\d+$') AS BIGINT) AS plant_id,
    coalesce(try_cast(
        regexp_extract(trim(f.value, '"'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
        AS DECIMAL(18, 6)
    ), 0) AS production_mwh
FROM (
    SELECT
        *,
        regexp_matches(line_text, '^("[^"]*"|[^,"]*)' || repeat(',("[^"]*"|[^,"]*)', 3) || '$')
            AS has_four_fields,
        regexp_extract(
            line_text,
            '^("[^"]*"|[^,"]*)' || repeat(',("[^"]*"|[^,"]*)', 3) || '$',
            ['day', 'hour', 'id', 'value']
        ) AS f
    FROM history_lines
)
