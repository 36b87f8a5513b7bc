-- uses: collections
SELECT *, name IS NOT DISTINCT FROM 'generation-i' AS selected FROM collections
