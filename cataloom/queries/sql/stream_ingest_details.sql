-- uses: details, detail_attrs, stored_rows
WITH newest AS (
    SELECT * FROM details
    WHERE kind = 'detail' AND rejection IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT id, name, tags, attr, value FROM newest LEFT JOIN detail_attrs USING (response_id)
UNION ALL
SELECT * FROM stored_rows ANTI JOIN newest USING (id)
