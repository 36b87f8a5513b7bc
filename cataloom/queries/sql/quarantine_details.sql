-- uses: latest
SELECT url, response_id, rejection AS reason
FROM latest
WHERE kind = 'detail' AND rejection IS NOT NULL
