-- The non-null entries of every document that is usable as an index.
-- uses: latest
SELECT page_url, (pos - 1)::INTEGER AS pos, entry ->> '$.name' AS name, entry ->> '$.url' AS url
FROM (
    SELECT url AS page_url, unnest(results) AS entry, generate_subscripts(results, 1) AS pos
    FROM (SELECT url, doc -> '$.results[*]' AS results FROM latest WHERE is_index)
)
WHERE json_type(entry) = 'OBJECT'
