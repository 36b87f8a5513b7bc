-- uses: judged
SELECT response_id, url, kind,
       CASE
           WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
           WHEN status >= 400 THEN 'http_error'
           WHEN CASE kind
               WHEN 'index' THEN is_index
               WHEN 'collection' THEN is_collection
               WHEN 'member' THEN is_member
               WHEN 'detail' THEN is_detail
               ELSE doc IS NOT NULL
           END THEN 'ok'
           ELSE 'malformed'
       END AS outcome,
       CASE
           WHEN outcome = 'ok' AND json_type(items) = 'ARRAY' THEN json_array_length(items)
       END::INTEGER AS n_items
FROM (
    SELECT *, CASE kind
        WHEN 'index' THEN json_extract(doc, '$.results')
        WHEN 'collection' THEN json_extract(doc, '$.species')
        WHEN 'member' THEN json_extract(doc, '$.varieties')
        WHEN 'detail' THEN json_extract(doc, '$.stats')
    END AS items
    FROM judged
)
