-- uses: readings
WITH RECURSIVE stored AS (
    SELECT *,
           CASE
               WHEN NOT usable THEN 'failed'
               WHEN epoch_us(fetched_at) < epoch_us(TIMESTAMP '2025-03-03') THEN 'stale'
               ELSE 'fresh'
           END AS reason
    FROM readings
    WHERE epoch_us(fetched_at) < epoch_us(TIMESTAMP '2025-03-10')
    QUALIFY row_number() OVER (PARTITION BY hop, url ORDER BY fetched_at DESC, response_id DESC) = 1
), standing AS (
    SELECT * FROM (SELECT * FROM stored WHERE reason = 'fresh' UNION ALL BY NAME SELECT * FROM readings)
    QUALIFY row_number() OVER (
        PARTITION BY hop, url ORDER BY reason NULLS LAST, fetched_at DESC, response_id DESC
    ) = 1
), reached(hop, url) AS (
    SELECT 'index', base_url || '/generation' FROM api_sites
    UNION
    SELECT next_hop, unnest(links) FROM reached JOIN standing USING (hop, url)
)
SELECT hop, url, coalesce(stored.reason, 'new') AS reason, standing.status,
       coalesce(standing.usable, false) AS usable,
       CASE WHEN hop = 'detail' AND standing.rejection IS NULL
           THEN try_cast(standing.doc ->> '$.id' AS BIGINT)
       END AS id
FROM reached LEFT JOIN stored USING (hop, url) LEFT JOIN standing USING (hop, url)
