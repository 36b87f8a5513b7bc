-- uses: entity_tags
SELECT tag, attr, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM (SELECT id, tag FROM entity_tags UNION ALL SELECT id, NULL FROM entity)
JOIN entity_attr ON entity_id = id
WHERE value IS NOT NULL
GROUP BY tag, attr
