SELECT attr, id, name, tags, value, value = max(value) OVER () AS is_overall_max
FROM entity JOIN entity_attr ON entity_id = id
QUALIFY value = max(value) OVER (PARTITION BY attr)
