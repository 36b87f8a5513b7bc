SELECT id, name, tags,
       max(value) FILTER (attr = 'hp') AS hp,
       max(value) FILTER (attr = 'attack') AS attack,
       max(value) FILTER (attr = 'defense') AS defense,
       max(value) FILTER (attr = 'special-attack') AS special_attack,
       max(value) FILTER (attr = 'special-defense') AS special_defense,
       max(value) FILTER (attr = 'speed') AS speed,
       count(*) FILTER (
           attr NOT IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')
       ) AS n_other,
       sum(value)::BIGINT AS total,
       first(attr ORDER BY value DESC, attr) FILTER (value IS NOT NULL) AS top_attr
FROM entity LEFT JOIN entity_attr ON entity_id = id
GROUP BY id, name, tags
