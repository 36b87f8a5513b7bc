-- uses: schedule, versions, feed_attrs
WITH applied AS (
    SELECT *, lag(record_id) OVER (PARTITION BY id, last_full ORDER BY load_id) AS previous
    FROM versions JOIN schedule USING (load_id)
),
written AS (SELECT load_id, id, attr FROM applied JOIN feed_attrs USING (record_id)),
held AS (
    SELECT load_id, id, attr FROM applied JOIN feed_attrs ON feed_attrs.record_id = previous
    UNION ALL
    SELECT load_id, id, attr FROM applied JOIN entity_attr ON entity_id = id
    WHERE previous IS NULL AND last_full IS NULL
),
deleted AS (SELECT * FROM held EXCEPT SELECT * FROM written)
SELECT load_id,
       (SELECT count(*) FROM feed WHERE feed.load_id = run.load_id) AS n_records,
       (SELECT count(*) FROM applied WHERE applied.load_id = run.load_id) AS n_entities,
       (SELECT count(*) FROM written WHERE written.load_id = run.load_id) AS n_attrs,
       (SELECT count(*) FROM deleted WHERE deleted.load_id = run.load_id) AS n_deleted,
       (SELECT min(id) FROM applied WHERE applied.load_id = run.load_id) AS min_id,
       (SELECT max(id) FROM applied WHERE applied.load_id = run.load_id) AS max_id
FROM load_runs run
