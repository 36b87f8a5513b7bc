SELECT entity_id, attr FROM entity_attr SEMI JOIN load_records ON id = entity_id
