-- The catalogue after the default load.
-- uses: stored_rows, loaded_rows
SELECT * FROM stored_rows ANTI JOIN loaded_rows USING (id)
UNION ALL
SELECT * FROM loaded_rows
