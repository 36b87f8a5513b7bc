-- uses: synced_rows
SELECT * FROM synced_rows
