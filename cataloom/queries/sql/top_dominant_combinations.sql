-- uses: scored
SELECT tags, count(*) AS n_dominant FROM scored WHERE dominant GROUP BY tags
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
