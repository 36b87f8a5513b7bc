-- The links of every document that is usable as a collection.
-- uses: latest
SELECT kind, collection_url, (pos - 1)::INTEGER AS member_pos, entry ->> '$.url' AS member_url
FROM (
    SELECT kind, url AS collection_url, unnest(species) AS entry,
           generate_subscripts(species, 1) AS pos
    FROM (SELECT kind, url, doc -> '$.species[*]' AS species FROM latest WHERE is_collection)
)
WHERE member_url IS NOT NULL
