-- The attributes of every valid detail.
-- uses: judged
SELECT response_id, entry ->> '$.stat.name' AS attr,
       try_cast(entry ->> '$.base_stat' AS BIGINT) AS value
FROM (
    SELECT response_id, unnest(stats) AS entry, generate_subscripts(stats, 1) AS pos
    FROM (SELECT response_id, doc -> '$.stats[*]' AS stats FROM judged WHERE rejection IS NULL)
)
QUALIFY pos = max(pos) OVER (PARTITION BY response_id, attr)
    AND attr IS NOT NULL AND value IS NOT NULL
