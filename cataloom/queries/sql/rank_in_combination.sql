-- uses: scored
SELECT id, name, tags, total, rank() OVER (PARTITION BY tags ORDER BY total DESC NULLS LAST) AS rank
FROM scored
ORDER BY tags NULLS FIRST, rank
