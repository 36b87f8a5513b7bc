-- uses: paths
SELECT site_id, collection_pos, member_pos, member_url, detail_url, outcome, id FROM paths
