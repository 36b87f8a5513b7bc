-- The stored entities that have attribute rows, with their total and dominance.
SELECT id, name, tags, sum(value)::BIGINT AS total,
       coalesce(max(value) = max(if(attr IN ('hp', 'defense'), value, 0)), false) AS dominant
FROM entity JOIN entity_attr ON entity_id = id
GROUP BY id, name, tags
