-- uses: synced_rows
SELECT tags, count(*) AS n_dominant
FROM (
    SELECT tags FROM synced_rows GROUP BY id, tags
    HAVING max(value) = max(if(attr IN ('hp', 'defense'), value, 0))
)
GROUP BY tags
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
