-- The entries on the first index page of each site.
-- uses: index_entries
SELECT site_id, pos AS collection_pos, name, url
FROM api_sites JOIN index_entries ON page_url = base_url || '/generation'
