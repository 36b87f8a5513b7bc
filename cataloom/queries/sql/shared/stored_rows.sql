-- The stored catalogue as one listing.
SELECT id, name, tags, attr, value FROM entity LEFT JOIN entity_attr ON entity_id = id
