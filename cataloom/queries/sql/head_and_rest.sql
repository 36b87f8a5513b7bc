SELECT id, regexp_extract(tags, '^[^/]*') AS head, regexp_replace(tags, '^[^/]*/?', '') AS rest
FROM entity
