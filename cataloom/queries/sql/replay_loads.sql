-- uses: schedule, versions, feed_attrs, stored_rows
WITH wipe AS (SELECT max(last_full) AS last_full FROM schedule),
standing AS (
    SELECT * FROM versions SEMI JOIN load_runs USING (load_id)
    WHERE load_id >= coalesce((SELECT last_full FROM wipe), load_id)
    QUALIFY load_id = max(load_id) OVER (PARTITION BY id)
)
SELECT id, name, tags, attr, value FROM standing LEFT JOIN feed_attrs USING (record_id)
UNION ALL
SELECT * FROM stored_rows ANTI JOIN standing USING (id) WHERE (SELECT last_full FROM wipe) IS NULL
