-- Each response, with whether it is usable as each kind and why its detail would be rejected.
-- uses: fetches
SELECT *,
    doc IS NOT NULL
        AND coalesce(json_type(doc, '$.results'), 'NULL') IN ('NULL', 'ARRAY')
        AND json_type(doc, '$.results[*]') <@ ['NULL', 'OBJECT'] AS is_index,
    doc IS NOT NULL
        AND coalesce(json_type(doc, '$.species'), 'NULL') IN ('NULL', 'ARRAY')
        AND json_type(doc, '$.species[*]') <@ ['NULL', 'OBJECT'] AS is_collection,
    doc IS NOT NULL
        AND coalesce(json_type(doc, '$.parent'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(doc, '$.varieties'), 'NULL') IN ('NULL', 'ARRAY')
        AND json_type(doc, '$.varieties[*]') <@ ['NULL', 'OBJECT']
        AND json_type(doc, '$.varieties[*].is_default') <@ ['NULL', 'BOOLEAN']
        AND json_type(doc, '$.varieties[*].entity') <@ ['NULL', 'OBJECT'] AS is_member,
    doc IS NOT NULL
        AND coalesce(json_type(doc, '$.types'), 'NULL') IN ('NULL', 'ARRAY')
        AND json_type(doc, '$.types[*]') <@ ['NULL', 'OBJECT']
        AND json_type(doc, '$.types[*].type') <@ ['NULL', 'OBJECT']
        AND coalesce(json_type(doc, '$.stats'), 'NULL') IN ('NULL', 'ARRAY')
        AND json_type(doc, '$.stats[*]') <@ ['NULL', 'OBJECT']
        AND json_type(doc, '$.stats[*].stat') <@ ['NULL', 'OBJECT']
        AND list_bool_and([
            coalesce(json_type(n), 'NULL') = 'NULL'
                OR json_type(n) IN ('BIGINT', 'UBIGINT') AND try_cast(n AS BIGINT) IS NOT NULL
            FOR n IN json_extract(doc, '$.stats[*].base_stat') || [json_extract(doc, '$.id')]
        ]) AS is_detail,
    CASE
        WHEN NOT succeeded THEN 'failed'
        WHEN NOT is_detail THEN 'malformed'
        WHEN coalesce(try_cast(doc ->> '$.id' AS BIGINT), 0) = 0 THEN 'bad_id'
        WHEN coalesce(doc ->> '$.name', '') = '' THEN 'bad_name'
        WHEN json_type(doc, '$.stats') = 'NULL' OR 'NULL' IN json_type(doc, '$.stats[*]')
            OR 'NULL' IN json_type(doc, '$.stats[*].stat') THEN 'null_stats'
        WHEN json_type(doc, '$.types') = 'NULL' OR 'NULL' IN json_type(doc, '$.types[*]')
            OR 'NULL' IN json_type(doc, '$.types[*].type') THEN 'null_types'
    END AS rejection
FROM fetches
