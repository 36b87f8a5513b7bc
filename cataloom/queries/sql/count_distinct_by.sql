SELECT lower(trim(piece, ' ')) AS tag, count(DISTINCT id) AS n_entities
FROM (SELECT id, unnest(string_split(tags, '/')) AS piece FROM load_records)
WHERE tag <> ''
GROUP BY tag
