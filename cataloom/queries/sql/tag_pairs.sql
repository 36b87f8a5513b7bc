-- uses: entity_tags
WITH counted AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS n FROM entity_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_entities,
       count(*) * (SELECT count(DISTINCT id) FROM entity_tags) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
