-- uses: members, records
SELECT member_url, detail_url,
       CASE
           WHEN detail_url IS NULL THEN 'no_default'
           WHEN latest.url IS NULL THEN 'waiting'
           WHEN NOT is_detail THEN 'unusable'
           WHEN rejection IS NOT NULL THEN 'invalid'
           ELSE 'resolved'
       END AS state,
       id, name
FROM members
LEFT JOIN latest ON latest.url = detail_url
LEFT JOIN records ON records.url = detail_url
WHERE members.kind = 'member'
