SELECT entity_id, attr, value FROM entity_attr
