-- uses: scored, tag_pieces
SELECT id, scored.name, tag, total,
       rank() OVER (PARTITION BY tag ORDER BY total DESC NULLS LAST) AS rank
FROM scored JOIN tag_pieces USING (id)
WHERE tag <> ''
ORDER BY tag, rank
