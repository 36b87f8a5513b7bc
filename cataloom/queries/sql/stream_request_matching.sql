-- uses: fetches
SELECT request_id, requests.url, response_id, status,
       (epoch_us(fetched_at) - epoch_us(requested_at)) // 1000 AS wait_ms
FROM (SELECT DISTINCT * FROM fetch_queue) requests
LEFT JOIN fetches ON fetches.url = requests.url
    AND epoch_us(fetched_at) - epoch_us(requested_at) BETWEEN 0 AND 600000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1
