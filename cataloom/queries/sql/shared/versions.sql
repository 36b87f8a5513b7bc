-- The record that wins each id in each load.
-- uses: feed
SELECT record_id, load_id, id, name, tags FROM feed
QUALIFY row_number() OVER (PARTITION BY id, load_id ORDER BY record_id DESC) = 1
