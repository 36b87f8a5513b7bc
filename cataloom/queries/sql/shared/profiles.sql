-- The stored entities that have all six core values, listed in the order of their names.
SELECT id, list(value ORDER BY attr) AS profile
FROM entity JOIN entity_attr ON entity_id = id
WHERE attr IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')
GROUP BY id
HAVING count(value) = 6
