SELECT DISTINCT entity_id, attr FROM attr_deletes
