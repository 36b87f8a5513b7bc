-- uses: latest
SELECT url, status, body, if(response_id IS NULL, 'no response', error) AS error,
       coalesce(succeeded, false) AS ok
FROM (SELECT DISTINCT url FROM fetch_queue WHERE url <> '') LEFT JOIN latest USING (url)
