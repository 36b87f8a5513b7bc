-- The last record per id over all collections.
-- uses: paths
SELECT response_id, id, name, tags FROM paths
WHERE outcome = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY site_id DESC, collection_pos DESC, member_pos DESC
) = 1
