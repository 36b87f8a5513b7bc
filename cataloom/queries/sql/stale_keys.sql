-- uses: winners, winner_attrs
SELECT entity_id, attr FROM entity_attr SEMI JOIN winners ON id = entity_id
EXCEPT
SELECT entity_id, attr FROM winner_attrs
