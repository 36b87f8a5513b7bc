-- uses: members
SELECT member_url, n_varieties, default_pos, detail_url FROM members WHERE kind = 'member'
