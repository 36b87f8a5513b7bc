WITH spellings AS (
    SELECT attr, count(*) AS n_rows,
           first_value(attr) OVER (
               PARTITION BY lower(regexp_replace(attr, '[ _-]', '', 'g'))
               ORDER BY count(*) DESC, attr DESC
           ) AS usual_attr
    FROM entity_attr
    GROUP BY attr
)
SELECT spellings.attr, usual_attr, n_rows, count(usual.attr) AS n_clashes
FROM spellings
JOIN entity_attr own ON own.attr = spellings.attr
LEFT JOIN entity_attr usual ON usual.entity_id = own.entity_id AND usual.attr = usual_attr
WHERE spellings.attr <> usual_attr
GROUP BY spellings.attr, usual_attr, n_rows
