-- uses: members
WITH RECURSIVE listed AS (SELECT member_url, parent_url FROM members WHERE kind = 'member'),
descent AS (
    SELECT member_url, member_url AS root_url, 0 AS depth
    FROM listed child
    WHERE NOT EXISTS (SELECT 1 FROM listed parent WHERE parent.member_url = child.parent_url)
    UNION ALL
    SELECT listed.member_url, root_url, depth + 1
    FROM descent JOIN listed ON parent_url = descent.member_url
)
SELECT member_url, root_url, depth, family_size
FROM listed
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_url) AS family_size FROM descent)
    USING (member_url)
