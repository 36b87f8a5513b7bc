-- uses: members, varieties, records
SELECT member_url, pos AS variety_pos, base.id AS default_id, other.id AS variant_id,
       other.total - base.total AS total_gain, other.tags = base.tags AS same_tags
FROM members
JOIN varieties USING (member_url)
JOIN records base ON base.url = detail_url
JOIN records other ON other.url = varieties.url
WHERE members.kind = 'member' AND pos <> default_pos
