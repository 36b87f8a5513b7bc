-- uses: tag_pieces
SELECT id, pos::INTEGER AS pos, piece FROM tag_pieces
