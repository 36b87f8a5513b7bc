-- uses: scored
SELECT id, name, tags, if(dominant, 'tanky', 'not_tanky') AS label FROM scored
