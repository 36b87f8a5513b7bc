-- uses: records, detail_attrs
SELECT url, id, name, tags, attr, value
FROM records LEFT JOIN detail_attrs USING (response_id)
WHERE kind = 'detail'
