-- uses: fetches
SELECT url, count(*) AS n_fetches, count(DISTINCT body) AS n_bodies,
       count(*) FILTER (changed) AS n_changes, max(fetched_at) FILTER (changed) AS last_changed_at
FROM (
    SELECT *, body <> lag(body) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS changed
    FROM fetches
    WHERE succeeded AND body IS NOT NULL
)
GROUP BY url
