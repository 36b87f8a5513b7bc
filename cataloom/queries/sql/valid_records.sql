-- uses: records
SELECT url, id, name, tags, n_attrs::INTEGER AS n_attrs FROM records WHERE kind = 'detail'
