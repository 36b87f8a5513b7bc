-- The incoming records, each once.
SELECT DISTINCT * FROM load_records
