-- Every document that is usable as a member, with its parent and its first default variety.
-- uses: latest, varieties
SELECT kind, latest.url AS member_url, doc ->> '$.parent.url' AS parent_url,
       len(json_extract(doc, '$.varieties[*]'))::INTEGER AS n_varieties,
       pos AS default_pos, nullif(varieties.url, '') AS detail_url
FROM latest LEFT JOIN varieties ON varieties.member_url = latest.url AND is_default
WHERE is_member
QUALIFY row_number() OVER (PARTITION BY latest.url ORDER BY pos) = 1
