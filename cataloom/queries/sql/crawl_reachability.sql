-- uses: latest
WITH RECURSIVE edges AS (
    SELECT url, unnest(CASE
        WHEN kind = 'index' AND is_index
            THEN [doc ->> '$.next'] || (doc ->> '$.results[*].url')
        WHEN kind = 'collection' AND is_collection
            THEN doc ->> '$.species[*].url'
        WHEN kind = 'member' AND is_member
            THEN [doc ->> '$.parent.url'] || (doc ->> '$.varieties[*].entity.url')
    END) AS target
    FROM latest
),
levels AS (
    SELECT 0 AS depth, list(DISTINCT base_url || '/generation') AS frontier, frontier AS seen
    FROM api_sites
    UNION ALL
    SELECT depth + 1, found, seen || found
    FROM levels, (
        SELECT list(DISTINCT target) AS found FROM edges
        WHERE target <> ''
          AND url IN (SELECT unnest(frontier) FROM levels)
          AND target NOT IN (SELECT unnest(seen) FROM levels)
    )
    WHERE len(found) > 0
)
SELECT url, depth, response_id IS NOT NULL AS fetched
FROM (SELECT unnest(frontier) AS url, depth FROM levels) FULL JOIN latest USING (url)
