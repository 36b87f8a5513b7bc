-- uses: source_records, detail_attrs
WITH source_attrs AS (
    SELECT id, attr, value FROM source_records JOIN detail_attrs USING (response_id)
),
unmatched AS (
    (SELECT * FROM source_attrs EXCEPT SELECT entity_id, attr, value FROM entity_attr)
    UNION ALL
    (SELECT entity_id, attr, value FROM entity_attr EXCEPT SELECT * FROM source_attrs)
),
compared AS (
    SELECT id, entity.name IS DISTINCT FROM source_records.name AS name_differs,
           entity.tags IS DISTINCT FROM source_records.tags AS tags_differ,
           id IN (SELECT id FROM unmatched) AS attrs_differ
    FROM entity JOIN source_records USING (id)
)
SELECT id, if(name_differs OR tags_differ OR attrs_differ, 'differs', 'same') AS state,
       name_differs, tags_differ, attrs_differ
FROM compared
UNION ALL SELECT id, 'only_stored', NULL, NULL, NULL FROM entity ANTI JOIN source_records USING (id)
UNION ALL SELECT id, 'only_source', NULL, NULL, NULL FROM source_records ANTI JOIN entity USING (id)
