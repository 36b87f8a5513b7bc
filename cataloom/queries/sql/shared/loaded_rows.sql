-- What the default load finds, as one listing.
-- uses: paths, detail_attrs
SELECT id, name, tags, attr, value
FROM (
    SELECT * FROM paths
    WHERE outcome = 'ok' AND collection = 'generation-i'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY site_id DESC, collection_pos DESC, member_pos DESC
    ) = 1
)
LEFT JOIN detail_attrs USING (response_id)
