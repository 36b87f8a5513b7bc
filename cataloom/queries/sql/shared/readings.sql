-- Each response as read at each hop: whether it is usable, and the links that the default load takes.
-- uses: judged
SELECT judged.*, hop, next_hop,
       CASE hop
           WHEN 'index' THEN is_index
           WHEN 'collection' THEN is_collection
           WHEN 'member' THEN is_member
           ELSE is_detail
       END AS usable,
       [link FOR link IN CASE hop
           WHEN 'index' THEN
               [e ->> '$.url' FOR e IN json_extract(doc, '$.results[*]') IF (e ->> '$.name') = 'generation-i']
           WHEN 'collection' THEN json_extract_string(doc, '$.species[*].url')
           WHEN 'member' THEN
               [v ->> '$.entity.url' FOR v IN json_extract(doc, '$.varieties[*]') IF (v ->> '$.is_default') = 'true'][:1]
       END IF usable AND link <> ''] AS links
FROM judged, (
    VALUES ('index', 'collection'), ('collection', 'member'), ('member', 'detail'), ('detail', NULL)
) hops(hop, next_hop)
