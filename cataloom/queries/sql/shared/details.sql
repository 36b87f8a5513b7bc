-- The id, name and tags of every response that is usable as a detail.
-- uses: judged
SELECT response_id, url, kind, fetched_at, rejection,
       try_cast(doc ->> '$.id' AS BIGINT) AS id, doc ->> '$.name' AS name,
       coalesce(array_to_string(
           [t FOR t IN json_extract_string(doc, '$.types[*].type.name') IF t <> ''], '/'
       ), '') AS tags
FROM judged
WHERE is_detail
