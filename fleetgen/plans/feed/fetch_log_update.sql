WITH regraded AS (SELECT * FROM explained_days WHERE request_date IN (SELECT day FROM absent_days))
SELECT request_date AS local_date, status, true AS regraded, detail
FROM regraded
WHERE status <> 'ok'
UNION ALL
SELECT local_date, status, false, detail
FROM fetch_log
WHERE local_date NOT IN (SELECT request_date FROM regraded)
