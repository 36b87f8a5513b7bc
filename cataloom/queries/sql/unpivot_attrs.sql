-- uses: winner_attrs
SELECT * FROM winner_attrs
