-- uses: feed_attrs
SELECT * FROM feed_attrs
