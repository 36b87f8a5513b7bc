-- uses: schedule, versions
WITH applied AS (
    SELECT load_id AS since, last_full, id, tags FROM versions JOIN schedule USING (load_id)
    UNION ALL
    SELECT NULL, NULL, id, tags FROM entity
),
states AS (
    SELECT load_id, id, tags
    FROM schedule JOIN applied ON applied.last_full IS NOT DISTINCT FROM schedule.last_full
    WHERE since IS NULL OR since <= load_id
    QUALIFY since IS NOT DISTINCT FROM max(since) OVER (PARTITION BY load_id, id)
)
SELECT load_id, lower(trim(piece, ' ')) AS tag, count(DISTINCT id) AS n_entities
FROM (SELECT load_id, id, unnest(string_split(tags, '/')) AS piece FROM states)
WHERE tag <> ''
GROUP BY load_id, tag
