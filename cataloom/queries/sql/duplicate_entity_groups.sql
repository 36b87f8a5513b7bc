-- uses: profiles
WITH RECURSIVE traits AS (
    SELECT id, 'name ' || lower(trim(name, ' ')) AS trait FROM entity WHERE trim(name, ' ') <> ''
    UNION ALL
    SELECT id, 'profile ' || profile::VARCHAR FROM profiles
),
spokes AS (SELECT id AS a, min(id) OVER (PARTITION BY trait) AS b FROM traits),
edges AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT id, id AS origin FROM entity
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = id WHERE origin < b
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
