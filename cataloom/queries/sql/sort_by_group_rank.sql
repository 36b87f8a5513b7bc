SELECT attr, id, name, value, rank() OVER (PARTITION BY attr ORDER BY value DESC NULLS LAST) AS rank
FROM entity JOIN entity_attr ON entity_id = id
ORDER BY attr, rank
