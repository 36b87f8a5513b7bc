-- Every piece of every stored tag combination, raw and normalised.
SELECT id, name, pos - 1 AS pos, piece, lower(trim(piece, ' ')) AS tag
FROM (
    SELECT id, name, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos
    FROM (SELECT id, name, string_split(tags, '/') AS pieces FROM entity)
)
