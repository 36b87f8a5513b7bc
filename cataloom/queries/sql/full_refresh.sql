-- uses: winner_rows
SELECT * FROM winner_rows
