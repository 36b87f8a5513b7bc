-- uses: entity_tags
SELECT tag, count(*) AS n_entities FROM entity_tags GROUP BY tag ORDER BY n_entities DESC
