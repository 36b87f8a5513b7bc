-- uses: loaded_rows
WITH early_responses AS (
    SELECT * FROM responses
    WHERE 2 * epoch_us(fetched_at)
        < (SELECT epoch_us(min(fetched_at)) + epoch_us(max(fetched_at)) FROM responses)
), before AS (
    WITH responses AS (SELECT * FROM early_responses)
    SELECT * FROM (
        -- includes: ingest_incremental
    )
), counts AS (
    SELECT id,
           count(*) FILTER (stored.attr IS NULL) AS added,
           count(*) FILTER (incoming.attr IS NULL) AS removed,
           count(*) FILTER (
               stored.attr = incoming.attr AND stored.value IS DISTINCT FROM incoming.value
           ) AS updated
    FROM (SELECT * FROM before WHERE attr IS NOT NULL) stored
    FULL JOIN (SELECT * FROM loaded_rows WHERE attr IS NOT NULL) incoming USING (id, attr)
    GROUP BY id
)
SELECT id,
       CASE
           WHEN stored.id IS NULL THEN 'new'
           WHEN stored.name = loaded.name AND stored.tags = loaded.tags
               AND coalesce(added + removed + updated, 0) = 0 THEN 'unchanged'
           ELSE 'changed'
       END AS status,
       coalesce(added, 0) AS n_added, coalesce(removed, 0) AS n_removed,
       coalesce(updated, 0) AS n_updated
FROM (SELECT DISTINCT id, name, tags FROM loaded_rows) loaded
LEFT JOIN (SELECT DISTINCT id, name, tags FROM before) stored USING (id)
LEFT JOIN counts USING (id)
WHERE status <> 'unchanged'
