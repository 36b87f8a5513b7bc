-- uses: winner_rows
WITH totals AS (
    SELECT id, name, tags, sum(value)::BIGINT AS total FROM winner_rows GROUP BY id, name, tags
),
entries AS (
    SELECT DISTINCT lower(trim(piece, ' ')) AS tag, id, name, total
    FROM (SELECT *, unnest(string_split(tags, '/')) AS piece FROM totals)
    WHERE tag <> '' AND total IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY tag ORDER BY total DESC) AS rank FROM entries QUALIFY rank <= 10
