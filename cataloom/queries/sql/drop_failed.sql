SELECT response_id, url, kind, status
FROM responses
WHERE status < 400 AND error IS NULL AND body IS NOT NULL
