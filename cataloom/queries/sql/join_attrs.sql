SELECT id, name, tags, attr, value FROM entity JOIN entity_attr ON entity_id = id
