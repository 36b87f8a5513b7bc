-- uses: tag_pieces
SELECT id, name, tag FROM tag_pieces
