-- The attribute rows of the winning records.
-- uses: winners, feed_attrs
SELECT id AS entity_id, attr, value FROM winners JOIN feed_attrs USING (record_id)
