-- uses: ingested_rows
SELECT *, n_dominant > 0 AND n_dominant = max(n_dominant) OVER () AS is_top
FROM (
    SELECT tags, count(*) AS n_entities, count(*) FILTER (dominant) AS n_dominant
    FROM (
        SELECT tags, max(value) = max(if(attr IN ('hp', 'defense'), value, 0)) AS dominant
        FROM ingested_rows
        GROUP BY id, tags
    )
    GROUP BY tags
)
