WITH counts AS (
    SELECT entity_id AS id, count(*) AS n_rows, count(*) - count(value) AS n_null,
           count(*) FILTER (
               attr IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')
           ) AS n_core
    FROM entity_attr
    GROUP BY entity_id
),
owned AS (SELECT * FROM counts SEMI JOIN entity USING (id))
SELECT id, 'orphan_attrs' AS issue, n_rows AS n FROM counts ANTI JOIN entity USING (id)
UNION ALL SELECT id, 'no_name', 1 FROM entity WHERE coalesce(name, '') = ''
UNION ALL SELECT id, 'no_tags', 1 FROM entity WHERE trim(coalesce(tags, ''), ' /') = ''
UNION ALL SELECT id, 'no_attrs', 1 FROM entity ANTI JOIN counts USING (id)
UNION ALL SELECT id, 'missing_core', 6 - n_core FROM owned WHERE n_core < 6
UNION ALL SELECT id, 'other_attrs', n_rows - n_core FROM owned WHERE n_rows > n_core
UNION ALL SELECT id, 'null_values', n_null FROM owned WHERE n_null > 0
