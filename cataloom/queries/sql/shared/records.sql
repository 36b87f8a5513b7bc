-- The record behind each url whose latest response is a valid detail.
-- uses: latest, details, detail_attrs
SELECT response_id, url, kind, id, name, tags, count(attr) AS n_attrs, sum(value)::BIGINT AS total,
       coalesce(max(value) = max(if(attr IN ('hp', 'defense'), value, 0)), false) AS dominant
FROM details SEMI JOIN latest USING (response_id) LEFT JOIN detail_attrs USING (response_id)
WHERE rejection IS NULL
GROUP BY response_id, url, kind, id, name, tags
