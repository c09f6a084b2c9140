-- The rows that an ingest adds.
SELECT * FROM accepted_rows WHERE request_date IN (SELECT day FROM absent_days)
