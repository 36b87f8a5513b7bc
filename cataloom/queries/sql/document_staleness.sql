WITH good AS (
    SELECT url, epoch_us(fetched_at) AS micros,
           body <> lag(body) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS changed
    FROM (SELECT DISTINCT * FROM responses)
    WHERE status < 400 AND error IS NULL AND body IS NOT NULL
), histories AS (
    SELECT url, count(*) FILTER (changed) AS n_changes,
           (max(micros) - min(micros)) / 86400e6 AS observed,
           (max(max(micros)) OVER () - max(micros)) / 86400e6 AS age_days
    FROM good
    GROUP BY url
), rates AS (
    SELECT url, age_days, (n_changes + 1) / (
        observed + (SELECT (sum(observed) + 1) / (sum(n_changes) + 1) FROM histories)
    ) AS changes_per_day
    FROM histories
)
SELECT url, changes_per_day, age_days, 1 - exp(-changes_per_day * age_days) AS chance_stale
FROM rates
