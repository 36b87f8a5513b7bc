-- uses: winner_attrs
SELECT entity_id, attr, coalesce(incoming.value, stored.value) AS value,
       CASE
           WHEN stored.attr IS NULL THEN 'inserted'
           WHEN incoming.attr IS NULL THEN 'kept'
           ELSE 'replaced'
       END AS action
FROM entity_attr stored FULL JOIN winner_attrs incoming USING (entity_id, attr)
