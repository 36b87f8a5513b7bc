WITH RECURSIVE peeled AS (
    SELECT id, 0 AS step, '' AS piece, tags || '/' AS rest FROM entity
    UNION ALL
    SELECT id, step + 1, split_part(rest, '/', 1), regexp_replace(rest, '^[^/]*/', '')
    FROM peeled
    WHERE length(rest) > 0
)
SELECT id, step, lower(trim(piece, ' ')) AS tag, rest FROM peeled WHERE step > 0
