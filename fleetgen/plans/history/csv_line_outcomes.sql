SELECT
    file_name,
    CASE WHEN is_skipped THEN 'skipped' WHEN fault IS NULL THEN 'loaded' ELSE 'quarantined' END
        AS outcome,
    if(is_skipped, NULL, fault) AS reason,
    count(*) AS n_lines,
    min(line_no) AS first_line_no
FROM (
    SELECT
        *,
        line_text IN ('', 'date,hour,pp_id,production_mwh') AS is_skipped,
        CASE
            WHEN NOT has_four_fields THEN 'not four fields with closed quotes'
            WHEN local_date IS NULL THEN 'no valid date'
            WHEN plant_id IS NULL THEN 'no valid plant id'
        END AS fault
    FROM parsed_lines
)
GROUP BY ALL
