-- The record that wins each id in the whole feed.
-- uses: feed
SELECT record_id, id, name, tags FROM feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id DESC, record_id DESC) = 1
