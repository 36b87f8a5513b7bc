SELECT entity_id, attr, value,
       rank() OVER (PARTITION BY attr ORDER BY value DESC NULLS LAST) AS rank
FROM entity_attr
