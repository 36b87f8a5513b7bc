-- uses: fetches
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, url,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS n_failures,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM (
    SELECT *, sum(succeeded::INTEGER) OVER in_order AS n_successes,
           lead(fetched_at) OVER in_order AS next_at
    FROM fetches
    WINDOW in_order AS (PARTITION BY url ORDER BY fetched_at, response_id)
)
WHERE NOT succeeded
GROUP BY url, n_successes
