SELECT name, count(*) AS n_entities FROM entity GROUP BY name ORDER BY n_entities DESC
