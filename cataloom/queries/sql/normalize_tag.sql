-- uses: tag_pieces
SELECT DISTINCT piece, tag FROM tag_pieces
