-- uses: judged
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS place
    FROM judged
    WHERE kind = 'detail'
), claims AS (
    SELECT arg_max(try_cast(doc ->> '$.id' AS BIGINT), place) FILTER (rejection IS NULL) AS id,
           min(fetched_at) FILTER (status IN (404, 410) AND place > last_success) AS withdrawn_at
    FROM (SELECT *, max(place) FILTER (succeeded) OVER (PARTITION BY url) AS last_success FROM ordered)
    GROUP BY url
), verdicts AS (
    SELECT id, bool_and(withdrawn_at IS NOT NULL) AS retired, max(withdrawn_at) AS last_withdrawal
    FROM claims
    GROUP BY id
)
SELECT id, CASE retired WHEN true THEN 'retired' WHEN false THEN 'kept' ELSE 'unclaimed' END AS state,
       if(retired, last_withdrawal, NULL) AS gone_since,
       (SELECT count(*) FROM entity_attr WHERE retired AND entity_id = id) AS n_attrs_deleted
FROM entity LEFT JOIN verdicts USING (id)
