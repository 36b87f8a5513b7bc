-- uses: scored, entity_tags
SELECT *, n_dominant / n_entities AS share,
       n_dominant > 0 AND n_dominant = max(n_dominant) OVER () AS is_top
FROM (
    SELECT tag, count(*) AS n_entities, count(*) FILTER (dominant) AS n_dominant
    FROM scored JOIN entity_tags USING (id)
    GROUP BY tag
)
