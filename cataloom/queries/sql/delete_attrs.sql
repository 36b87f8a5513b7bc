SELECT entity_id, attr, value FROM entity_attr ANTI JOIN attr_deletes USING (entity_id, attr)
