-- uses: scored
SELECT max(total) AS max_total FROM scored
