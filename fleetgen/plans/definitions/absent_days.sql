-- The days of the default calendar that have no reading.
SELECT day::DATE AS day FROM range(DATE '2019-05-16', DATE '2022-05-01', INTERVAL 1 DAY) t(day)
EXCEPT
SELECT local_date FROM readings
