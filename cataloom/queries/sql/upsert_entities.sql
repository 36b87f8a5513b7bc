-- uses: winners
SELECT id, name, tags, if(id IN (SELECT id FROM entity), 'replaced', 'inserted') AS action
FROM winners
UNION ALL
SELECT id, name, tags, 'kept' FROM entity ANTI JOIN winners USING (id)
