-- uses: collections, paths
SELECT site_id, collection_pos, collections.name AS collection, count(member_url) AS n_members,
       count(detail_url) AS n_default_urls, count(id) AS n_records,
       coalesce(sum(n_attrs), 0)::BIGINT AS n_attrs, min(id) AS min_id, max(id) AS max_id
FROM collections LEFT JOIN paths USING (site_id, collection_pos)
GROUP BY site_id, collection_pos, collections.name
