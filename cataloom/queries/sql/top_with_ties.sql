-- uses: scored
SELECT id, name, tags, total FROM scored QUALIFY total = max(total) OVER ()
