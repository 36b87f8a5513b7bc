-- uses: versions, feed_attrs
WITH applied AS (
    SELECT *, lag(record_id) OVER (PARTITION BY id ORDER BY load_id) AS previous FROM versions
),
written AS (SELECT load_id, id, attr, value FROM applied JOIN feed_attrs USING (record_id)),
held AS (
    SELECT load_id, id, attr, value FROM applied JOIN feed_attrs ON feed_attrs.record_id = previous
    UNION ALL
    SELECT load_id, id, attr, value FROM applied JOIN entity_attr ON entity_id = id
    WHERE previous IS NULL
)
SELECT load_id, id AS entity_id, attr,
       CASE
           WHEN held.id IS NULL THEN 'insert'
           WHEN written.id IS NULL THEN 'delete'
           ELSE 'update'
       END AS change,
       held.value AS old_value, written.value AS new_value
FROM held FULL JOIN written USING (load_id, id, attr)
WHERE (held.value = written.value) IS NOT TRUE
