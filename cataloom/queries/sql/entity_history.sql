-- uses: versions, feed_attrs
WITH described AS (
    SELECT id, load_id, name, tags, count(attr) AS n_attrs, sum(value)::BIGINT AS total,
           (name, tags, list((attr, value) ORDER BY attr)) AS content
    FROM versions LEFT JOIN feed_attrs USING (record_id)
    GROUP BY id, load_id, name, tags
),
starts AS (
    SELECT * FROM described
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY load_id)
)
SELECT id, load_id AS from_load, lead(load_id) OVER (PARTITION BY id ORDER BY load_id) AS to_load,
       name, tags, n_attrs, total
FROM starts
