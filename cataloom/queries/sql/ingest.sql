-- uses: paths, loaded_rows
WITH followed AS (SELECT * FROM paths WHERE collection = 'generation-i')
SELECT 'sites' AS figure, count(*) AS n FROM api_sites
UNION ALL
SELECT 'sites_skipped', count(*)
FROM api_sites ANTI JOIN latest ON url = base_url || '/generation' AND is_index
UNION ALL SELECT 'collections', count(*) FROM collections WHERE name = 'generation-i'
UNION ALL SELECT 'members', count(*) FROM followed
UNION ALL SELECT 'default_urls', count(detail_url) FROM followed
UNION ALL SELECT 'records', count(id) FROM followed
UNION ALL SELECT 'entities_written', count(DISTINCT id) FROM loaded_rows
UNION ALL SELECT 'attrs_written', count(attr) FROM loaded_rows
UNION ALL
SELECT 'attrs_deleted', count(*)
FROM (
    SELECT entity_id, attr FROM entity_attr SEMI JOIN loaded_rows ON id = entity_id
    EXCEPT SELECT id, attr FROM loaded_rows
)
