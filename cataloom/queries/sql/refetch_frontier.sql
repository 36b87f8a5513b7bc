-- uses: collections, member_links, members
WITH listed AS (SELECT member_url FROM collections JOIN member_links ON collection_url = url),
needed AS (
    SELECT 'index' AS hop, base_url || '/generation' AS url FROM api_sites
    UNION SELECT 'collection', url FROM collections
    UNION SELECT 'member', member_url FROM listed
    UNION SELECT 'detail', detail_url FROM listed JOIN members USING (member_url)
)
SELECT hop, url,
       CASE succeeded WHEN true THEN 'malformed' WHEN false THEN 'failed' ELSE 'never_fetched' END
           AS reason,
       (SELECT count(*) FROM fetches WHERE fetches.url = needed.url) AS n_attempts
FROM needed LEFT JOIN latest USING (url)
WHERE url <> '' AND CASE hop
    WHEN 'index' THEN is_index
    WHEN 'collection' THEN is_collection
    WHEN 'member' THEN is_member
    ELSE is_detail
END IS NOT TRUE
