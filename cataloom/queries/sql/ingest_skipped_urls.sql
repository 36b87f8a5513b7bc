-- uses: readings
WITH RECURSIVE standing AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY hop, url ORDER BY fetched_at DESC, response_id DESC) = 1
), ways(hop, url) AS (
    SELECT 'index', base_url || '/generation' FROM api_sites
    UNION ALL
    SELECT next_hop, unnest(links) FROM ways JOIN standing USING (hop, url)
)
SELECT hop, url,
       CASE
           WHEN response_id IS NULL THEN 'never_fetched'
           WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
           WHEN status >= 400 THEN 'http_error'
           WHEN NOT usable THEN 'malformed'
           WHEN hop = 'detail' THEN if(rejection IS NULL, NULL, 'invalid')
           WHEN len(links) = 0 THEN 'no_links'
       END AS reason,
       response_id, status, error, n_paths
FROM (SELECT hop, url, count(*) AS n_paths FROM ways GROUP BY ALL) LEFT JOIN standing USING (hop, url)
WHERE reason IS NOT NULL
