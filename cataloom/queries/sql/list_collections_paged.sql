-- uses: index_entries
WITH RECURSIVE walk AS (
    SELECT site_id, base_url || '/generation' AS page_url, [page_url] AS visited FROM api_sites
    UNION ALL
    SELECT site_id, doc ->> '$.next' AS next_url, visited || [next_url]
    FROM walk JOIN latest ON url = page_url
    WHERE is_index AND NOT list_contains(visited, next_url)
)
SELECT site_id, len(visited)::INTEGER AS page, pos, name, url
FROM walk JOIN index_entries USING (page_url)
