-- uses: ingested_rows
SELECT * FROM ingested_rows
