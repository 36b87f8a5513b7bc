-- uses: scored, tag_pieces
SELECT 'count_by_combination' AS report, count(*) AS n_rows FROM (SELECT DISTINCT tags FROM entity)
UNION ALL
SELECT 'count_by_tag', count(DISTINCT tag) FROM tag_pieces WHERE tag <> ''
UNION ALL
SELECT 'rank_in_combination', count(*) FROM scored
UNION ALL
SELECT 'rank_in_tag', count(*) FROM scored JOIN tag_pieces USING (id) WHERE tag <> ''
UNION ALL
SELECT 'classify_dominant', count(*) FROM scored
UNION ALL
SELECT 'top_dominant_combinations', count(*)
FROM (
    SELECT tags FROM scored WHERE dominant GROUP BY tags
    QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
)
