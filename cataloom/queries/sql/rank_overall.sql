-- uses: scored
SELECT id, name, total, rank() OVER (ORDER BY total DESC NULLS LAST) AS rank FROM scored
