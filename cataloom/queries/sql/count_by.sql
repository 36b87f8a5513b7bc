SELECT attr, count(*) AS n_rows FROM entity_attr GROUP BY attr
