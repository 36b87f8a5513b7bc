-- Each response once. Its doc is the body, if the fetch succeeded and that is one JSON object.
SELECT DISTINCT *, coalesce(status < 400 AND error IS NULL, false) AS succeeded,
       CASE WHEN succeeded AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' THEN body END
       END AS doc
FROM responses
