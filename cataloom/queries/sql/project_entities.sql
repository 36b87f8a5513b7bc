-- uses: winners
SELECT id, name, tags FROM winners
