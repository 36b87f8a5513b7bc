-- uses: member_links
SELECT collection_url, member_pos, member_url FROM member_links WHERE kind = 'collection'
