-- The distinct single tags of each stored entity.
-- uses: tag_pieces
SELECT DISTINCT id, tag FROM tag_pieces WHERE tag <> ''
