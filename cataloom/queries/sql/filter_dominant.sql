-- uses: scored
SELECT id, name, tags, total FROM scored WHERE dominant
