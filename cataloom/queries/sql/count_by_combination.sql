SELECT tags, count(*) AS n_entities FROM entity GROUP BY tags ORDER BY n_entities DESC
