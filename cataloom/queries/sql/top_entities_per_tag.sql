-- uses: scored, entity_tags
SELECT tag, id, name, total, rank() OVER (PARTITION BY tag ORDER BY total DESC) AS rank
FROM scored JOIN entity_tags USING (id)
WHERE total IS NOT NULL
QUALIFY rank <= 10
