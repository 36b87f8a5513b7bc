-- Every path from a site to a listed member, and what it leads to.
-- uses: collections, member_links, members, records
SELECT site_id, collection_pos, collections.name AS collection, member_pos, member_url, detail_url,
       CASE
           WHEN n_varieties IS NULL THEN 'member_unusable'
           WHEN detail_url IS NULL THEN 'no_default'
           WHEN is_detail IS NOT TRUE THEN 'detail_unusable'
           WHEN rejection IS NOT NULL THEN 'invalid'
           ELSE 'ok'
       END AS outcome,
       records.* EXCLUDE (url, kind)
FROM collections
JOIN member_links ON collection_url = collections.url
LEFT JOIN members USING (member_url)
LEFT JOIN latest ON latest.url = detail_url
LEFT JOIN records ON records.url = detail_url
