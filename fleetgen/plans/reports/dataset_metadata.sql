WITH figures AS (
    SELECT
        (SELECT count(*) FROM plants) AS n_plants,
        count(*) AS n_days,
        count(*) FILTER (is_complete) AS n_complete
    FROM stored_days
),
problems AS (
    SELECT string_agg(status || ': ' || n, ', ' ORDER BY n DESC, status) AS summary
    FROM (SELECT status, count(*) AS n FROM fetch_log GROUP BY status)
)
SELECT 'Date Pulled' AS field_name, '2022-05-01' AS field_value
UNION ALL
SELECT 'Coverage End', '30 April 2022'
UNION ALL
SELECT 'Total days fetched', n_days::TEXT FROM figures
UNION ALL
SELECT 'Expected rows/day', format('{} (24h x {} plants)', 24 * n_plants, n_plants) FROM figures
UNION ALL
SELECT
    'Complete days (>=80%)',
    format(
        '{} / {}  ({}%)',
        n_complete,
        n_days,
        if(n_days = 0, '0', printf('%.1f', round_even(1000 * n_complete / n_days, 0) / 10))
    )
FROM figures
UNION ALL
SELECT 'Partial days (<80%)', (n_days - n_complete)::TEXT FROM figures
UNION ALL
SELECT 'Non-OK fetch results', coalesce(summary, 'None logged') FROM problems
