SELECT entity_id, max(value) AS top_value,
       max(if(attr IN ('hp', 'defense'), value, 0)) AS top_focus_value
FROM entity_attr
GROUP BY entity_id
