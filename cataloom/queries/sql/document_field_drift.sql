-- uses: fetches
SELECT kind, key AS field,
       CASE
           WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           WHEN type = 'VARCHAR' THEN 'string'
           ELSE lower(type)
       END AS json_type,
       count(DISTINCT response_id) AS n_responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fetches, json_each(doc)
GROUP BY ALL
