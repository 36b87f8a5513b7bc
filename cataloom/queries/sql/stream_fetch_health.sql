-- uses: fetches
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, kind,
       count(*) AS n_responses,
       count(*) FILTER (error IS NOT NULL OR status IS NULL) AS n_transport_errors,
       count(*) FILTER (error IS NULL AND status >= 400) AS n_http_errors,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM fetches
GROUP BY hour_start, kind
