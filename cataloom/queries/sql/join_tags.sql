-- uses: details
SELECT response_id, url, tags FROM details WHERE kind = 'detail'
