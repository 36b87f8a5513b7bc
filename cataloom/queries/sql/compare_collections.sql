-- uses: paths
SELECT collection, count(*) AS n_entities, avg(total) AS mean_total,
       count(*) FILTER (dominant) AS n_dominant
FROM (
    SELECT * FROM paths
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY collection, id ORDER BY site_id DESC, collection_pos DESC, member_pos DESC
    ) = 1
)
GROUP BY collection
