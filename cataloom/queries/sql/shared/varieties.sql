-- The varieties of every document that is usable as a member.
-- uses: latest
SELECT member_url, (pos - 1)::INTEGER AS pos, (entry ->> '$.is_default') = 'true' AS is_default,
       entry ->> '$.entity.url' AS url
FROM (
    SELECT url AS member_url, unnest(listed) AS entry, generate_subscripts(listed, 1) AS pos
    FROM (SELECT url, doc -> '$.varieties[*]' AS listed FROM latest WHERE is_member)
)
