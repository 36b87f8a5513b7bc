-- uses: stored_rows, synced_rows
WITH ranked AS (
    SELECT synced, id, tags,
           rank() OVER (PARTITION BY synced, tags ORDER BY sum(value) DESC NULLS LAST) AS rank
    FROM (SELECT false AS synced, * FROM stored_rows UNION ALL SELECT true, * FROM synced_rows)
    WHERE attr IS NOT NULL
    GROUP BY synced, id, tags
)
SELECT id, earlier.tags AS old_tags, earlier.rank AS old_rank,
       later.tags AS new_tags, later.rank AS new_rank,
       if(old_tags IS NOT DISTINCT FROM new_tags, old_rank - new_rank, NULL) AS places_gained
FROM (SELECT * FROM ranked WHERE NOT synced) earlier
FULL JOIN (SELECT * FROM ranked WHERE synced) later USING (id)
