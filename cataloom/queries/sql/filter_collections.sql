-- uses: collections
SELECT * FROM collections WHERE name = 'generation-i'
