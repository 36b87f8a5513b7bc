-- The catalogue after an incremental sync of the whole feed.
-- uses: stored_rows, winner_rows
SELECT * FROM stored_rows ANTI JOIN winner_rows USING (id)
UNION ALL
SELECT * FROM winner_rows
