SELECT
    request_date,
    attempt,
    coalesce(recorded, false) AS recorded,
    error_text IS NOT NULL AS raised,
    len(column_names)::INT AS n_columns,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(n_names, 0) AS n_names,
    coalesce(n_null_totals, 0) AS n_null_totals
FROM (SELECT DISTINCT *, true AS recorded FROM fetch_attempts)
FULL JOIN (
    SELECT
        request_date,
        attempt,
        count(*) AS n_rows,
        count(DISTINCT power_plant_name) AS n_names,
        count(*) FILTER (total_text IS NULL) AS n_null_totals
    FROM feed_rows
    GROUP BY ALL
) USING (request_date, attempt)
WHERE request_date BETWEEN DATE '2019-05-16' AND DATE '2022-04-30'
