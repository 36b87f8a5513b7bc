SELECT entity_id, attr, value, if(attr IN ('hp', 'defense'), 'focus', 'other') AS role
FROM entity_attr
