-- Each record's attributes: its last entry per name, unless the name or the value is null.
-- uses: feed
SELECT record_id, entry.attr AS attr, entry.value AS value
FROM (SELECT record_id, unnest(attrs) AS entry, generate_subscripts(attrs, 1) AS pos FROM feed)
QUALIFY pos = max(pos) OVER (PARTITION BY record_id, entry.attr)
    AND entry.attr IS NOT NULL AND entry.value IS NOT NULL
