-- The winning records as one listing.
-- uses: winners, feed_attrs
SELECT id, name, tags, attr, value FROM winners LEFT JOIN feed_attrs USING (record_id)
