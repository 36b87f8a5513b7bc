-- uses: winners, winner_attrs
WITH counts AS (
    SELECT entity_id AS id,
           count(*) FILTER (stored.attr IS NULL) AS added,
           count(*) FILTER (incoming.attr IS NULL) AS removed,
           count(*) FILTER (
               stored.attr = incoming.attr AND stored.value IS DISTINCT FROM incoming.value
           ) AS updated
    FROM entity_attr stored FULL JOIN winner_attrs incoming USING (entity_id, attr)
    GROUP BY entity_id
)
SELECT id,
       CASE
           WHEN entity.id IS NULL THEN 'new'
           WHEN entity.name = winners.name AND entity.tags = winners.tags
               AND coalesce(added + removed + updated, 0) = 0 THEN 'unchanged'
           ELSE 'changed'
       END AS status,
       coalesce(added, 0) AS n_added, coalesce(removed, 0) AS n_removed,
       coalesce(updated, 0) AS n_updated
FROM winners LEFT JOIN entity USING (id) LEFT JOIN counts USING (id)
