-- uses: loaded_rows
SELECT * FROM loaded_rows
