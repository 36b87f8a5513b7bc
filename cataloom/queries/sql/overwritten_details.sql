-- uses: paths, detail_attrs, source_records
WITH claims AS (
    SELECT response_id, detail_url, id, name, tags,
           list((attr, value) ORDER BY attr) FILTER (attr IS NOT NULL) AS entries
    FROM (SELECT DISTINCT response_id, detail_url, id, name, tags FROM paths WHERE outcome = 'ok')
    LEFT JOIN detail_attrs USING (response_id)
    GROUP BY response_id, detail_url, id, name, tags
)
SELECT loser.detail_url, id, winner.detail_url AS winning_url,
       loser.name = winner.name AND loser.tags = winner.tags
           AND loser.entries IS NOT DISTINCT FROM winner.entries AS same_content
FROM claims loser
JOIN (SELECT * FROM claims SEMI JOIN source_records USING (response_id)) winner USING (id)
WHERE loser.detail_url <> winner.detail_url
